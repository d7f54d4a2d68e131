"""Shared SQL fragments for the DuckDB reference queries. The tests compare each Spark query with its reference.

The reference SQL favours simplicity (windows, full joins, one row per cell) over scalability, and it
shares no expressions with the Spark code.
"""

from cohortfuse.functions.values import MISSING_TOKENS
from cohortfuse.schemas import GROUP_SCHEMAS


def quote_literals(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def missing(expr: str) -> str:
    return f"coalesce({expr} IN ({quote_literals(MISSING_TOKENS)}), true)"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    is_numeric = rf"regexp_full_match(trim({expr}, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} THEN {finite(f'try_cast({expr} AS DOUBLE)')} END"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def utc_day(epoch_seconds: str) -> str:
    return f"DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT"


def latest(group: str) -> str:
    return f"""(SELECT * FROM {group}_store QUALIFY row_number() OVER (PARTITION BY {GROUP_SCHEMAS[group].record_id}
        ORDER BY eventtime DESC, write_time DESC, api_invocation_time DESC) = 1)"""


def current(group: str) -> str:
    return f"(SELECT * FROM {latest(group)} WHERE NOT is_deleted)"


def populated_count_sql(group: str) -> str:
    dtypes = GROUP_SCHEMAS[group].values
    populated_flags = (
        f"({finite(name) if dtype == 'double' else name} IS NOT NULL)::INT"
        for name, dtype in dtypes.items()
    )
    return f"list_sum([{', '.join(populated_flags)}])::INT"


def union_over_groups(build_select) -> str:
    """Return the UNION ALL of ``build_select(group, id_column)`` over the three feature groups."""
    return " UNION ALL ".join(
        build_select(group, schema.record_id) for group, schema in GROUP_SCHEMAS.items()
    )


STORED_ROWS = union_over_groups(
    lambda group, id_column: f"""SELECT '{group}' AS feature_group, {id_column} AS record_id, eventtime, write_time,
        api_invocation_time, is_deleted FROM {group}_store"""
)
