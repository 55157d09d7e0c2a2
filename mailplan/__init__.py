"""Spark-native e-mail send planning.

The package cleans and joins campaign performance reports, campaign catalogues
and recipient-list inventories, ranks offers and lists per mailbox provider
(ISP), applies cooldown and reuse rules, allocates offers to lists within a
volume budget, trains performance classifiers with MLlib, and stores, audits
and exports the resulting plans.  Every operator is a function from Spark
DataFrames to a Spark DataFrame.
"""

from mailplan.params import PlanParams, BudgetTier, budget_tier

__all__ = ["PlanParams", "BudgetTier", "budget_tier"]
