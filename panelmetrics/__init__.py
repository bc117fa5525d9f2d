"""Spark analytics for daily panel data: counts reported per date and entity.

The package loads and validates delivered feed files, keeps raw, cleaned
(staging) and metric layers as month-partitioned Parquet tables, computes
rollups, moving averages, growth rates, ranks and trends, and answers the
reporting queries of a dashboard as lazy DataFrames.
"""

__all__ = ["schema"]
