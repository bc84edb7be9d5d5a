"""DuckDB SQL equivalents of the ``uploads`` queries."""

from tillwatch.plans.shared_sql import CLEAN, latest
from tillwatch.schemas import FACT_COLUMNS

_NAMED_FIELDS = ", ".join(
    f"nullif(fields[len(header) + 1 - list_position(list_reverse(header), '{name}')], '') AS {name}"
    for name in FACT_COLUMNS
)

_PARSED = rf"""
WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines
    FROM sales_csv_files
), split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
), headers AS (
    SELECT file_id, fields AS header FROM split WHERE line_no = 1 AND list_has_all(fields, {list(FACT_COLUMNS)})
), records AS (
    SELECT file_id, {_NAMED_FIELDS} FROM split JOIN headers USING (file_id) WHERE line_no > 1
)
"""

CSV_SCAN = f"{_PARSED} SELECT * FROM records"

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_TYPES = {
    "date": (_DATE, "DATE"),
    "store_id": (_INTEGER, "BIGINT"),
    "product_id": (_INTEGER, "BIGINT"),
    "units_sold": (_INTEGER, "INT"),
    "net_sales": (_DECIMAL, "DECIMAL(12, 2)"),
    "transaction_count": (_INTEGER, "INT"),
    "load_timestamp": (
        _DATE + "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?",
        "TIMESTAMP",
    ),
}


def _try_cast_sql(column: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END"


_HAS_TYPE_MISMATCH = " OR ".join(
    f"({name} IS NOT NULL AND {_try_cast_sql(name, *type_spec)} IS NULL)"
    for name, type_spec in _TYPES.items()
)

CSV_TYPED_LOAD = f"""
{_PARSED}, verdicts AS (
    SELECT file_id, CASE
        WHEN file_id NOT IN (SELECT file_id FROM headers) THEN 'MISSING_COLUMN'
        WHEN file_id IN (SELECT file_id FROM records WHERE {_HAS_TYPE_MISMATCH}) THEN 'BAD_VALUE' ELSE 'LOADED'
    END AS status
    FROM sales_csv_files
)
SELECT v.file_id, status, count(r.file_id) AS row_count,
    coalesce(sum({_try_cast_sql("net_sales", *_TYPES["net_sales"])}), 0)::DOUBLE AS revenue,
    max({_try_cast_sql("load_timestamp", *_TYPES["load_timestamp"])}) AS newest_load
FROM verdicts v LEFT JOIN records r ON r.file_id = v.file_id AND status = 'LOADED' GROUP BY v.file_id, status
"""

_NUMBER = _DECIMAL + "([eE][+-]?[0-9]+)?"

COERCE_NUMERIC = f"""
{_PARSED}, numbers AS (
    SELECT *, {_try_cast_sql("units_sold", _NUMBER, "DOUBLE")} AS units, {_try_cast_sql("net_sales", _NUMBER, "DOUBLE")} AS sales
    FROM records
)
SELECT file_id, date, store_id, product_id, units AS units_sold, sales AS net_sales,
    (n.units_sold IS NOT NULL AND units IS NULL)::INT + (n.net_sales IS NOT NULL AND sales IS NULL)::INT
        AS bad_values
FROM numbers n
"""

RESENT_UPLOADS = """
SELECT file_id, file_name, received_at, first(file_id) OVER same AS first_file_id,
    first(received_at) OVER same AS first_received_at
FROM sales_csv_files WINDOW same AS (PARTITION BY content ORDER BY received_at, file_id)
QUALIFY file_id <> first_file_id
"""

_TYPED_COLUMNS = ", ".join(
    f"{_try_cast_sql(name, *type_spec)} AS {name}" for name, type_spec in _TYPES.items()
)

UPLOAD_RECONCILIATION = f"""
{_PARSED}, uploaded AS (SELECT {_TYPED_COLUMNS} FROM (SELECT * FROM records WHERE NOT ({_HAS_TYPE_MISMATCH})))
SELECT u.store_id, count(c.date) FILTER (u.net_sales IS NOT DISTINCT FROM c.net_sales) AS confirmed,
    count(c.date) FILTER (u.net_sales IS DISTINCT FROM c.net_sales) AS contradicted,
    count(*) - count(c.date) AS not_in_extract, coalesce(sum(u.net_sales), 0)::DOUBLE AS uploaded_revenue,
    coalesce(sum(c.net_sales), 0)::DOUBLE AS extract_revenue
FROM {latest("uploaded")} u LEFT JOIN {CLEAN} c
    ON c.date = u.date AND c.store_id = u.store_id AND c.product_id = u.product_id
WHERE u.date IS NOT NULL AND u.store_id IS NOT NULL AND u.product_id IS NOT NULL GROUP BY u.store_id
"""
