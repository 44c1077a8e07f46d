"""Collects the reference SQL kept beside each query's code."""

from __future__ import annotations

from ..operators import analysis_sql, layer_sql, order_flow_sql, trade_sql, warehouse_sql


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the source tables registered as views under their names."""
    out: dict[str, str] = {}
    for module in (warehouse_sql, analysis_sql, order_flow_sql, trade_sql, layer_sql):
        out.update(module.QUERIES)
    return out
