"""The planner: greedy allocation of offers to recipient lists."""
