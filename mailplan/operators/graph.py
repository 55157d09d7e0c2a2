"""ISPs linked through shared list names, as connected components.

The planner caps each list name at two placements across the whole run, so
ISPs that list the same file name influence each other; components of that
relation can be planned independently and in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailplan.operators.components import connected_components


def components(isp_files: DataFrame, null_links: bool = False) -> DataFrame:
    """(isp_name, group_id, group_size) for every ISP of ``isp_files``
    (columns isp_name, datafile); group_id is the smallest ISP name in the
    component.

    ``null_links`` says whether ISPs that list a null file name share it.  The
    planner counts a null name like any other towards the two-use cap, so it
    groups with it; by default null names never link.

    The links are a star for each file name: every ISP that lists it is linked
    to the smallest one (k links, not k*k pairs)."""
    pairs = isp_files.select("isp_name", "datafile").distinct()
    named = pairs if null_links else pairs.where(F.col("datafile").isNotNull())
    named = named.select("isp_name", F.struct("datafile").alias("name"))  # a struct joins null with null
    hub = named.groupBy("name").agg(F.min("isp_name").alias("b"))
    links = named.join(hub, "name").select(F.col("isp_name").alias("a"), "b")
    own = pairs.select(F.col("isp_name").alias("a"), F.col("isp_name").alias("b"))
    found = connected_components(links.unionByName(own))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("isp_name"), F.col("component").alias("group_id"), "group_size")
