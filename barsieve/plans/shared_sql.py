"""Shared CTEs for the DuckDB reference queries that tests compare job output against.

They favor clarity, using sliding window frames and full per-date ranking, and share none of the
jobs' optimizations. The jobs themselves never run them.
"""

OHLCV_COLUMNS = 'open, high, low, "close", volume, volume_valued'
FACTOR_COLUMNS = '"close", sma50, sma150, sma200, high52, low52, sma_momentum'

STORED_CTES = f"""
stored_stocks AS (SELECT CAST(dt AS DATE) AS dt, code, {OHLCV_COLUMNS} FROM stock_bars),
stored_indexes AS (SELECT CAST(dt AS DATE) AS dt, code, {OHLCV_COLUMNS} FROM index_bars),
stored AS (
  SELECT 'stock' AS kind, * FROM stored_stocks UNION ALL SELECT 'index', * FROM stored_indexes
)"""

# The CTEs below read bars from `stocks` and `indexes`.
BAR_CTES = (
    f"{STORED_CTES}, stocks AS (FROM stored_stocks), indexes AS (FROM stored_indexes)"
)

_RETURN_EXPR = """
  CASE WHEN "close" IS NULL OR lag("close") OVER w IS NULL THEN 0
       ELSE ("close" - lag("close") OVER w) / nullif(lag("close") OVER w, 0) END"""

DATE_WINDOW = "WINDOW w AS (PARTITION BY code ORDER BY dt)"


def moving_average_sql(period: int, column: str = '"close"') -> str:
    """Build a SQL expression for a moving average over the named window ``w``."""
    frame = f"OVER (w ROWS {period - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {period} THEN sum({column}) {frame} / {period} END"


FACTOR_CTES = f"""
index_returns AS (SELECT dt, code, {_RETURN_EXPR} AS index_return FROM indexes {DATE_WINDOW}),
kospi AS (SELECT dt, index_return FROM index_returns WHERE code = 'kospi'),
history AS (
  SELECT *, stock_return / nullif(index_return, 0) AS rs
  FROM (
    SELECT *,
      {moving_average_sql(50)} AS sma50, {moving_average_sql(150)} AS sma150, {moving_average_sql(200)} AS sma200,
      max(high) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS high52,
      min(low) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS low52,
      lag("close", 20) OVER w - lag("close", 21) OVER w AS sma_momentum,
      (lead("close", 20) OVER w - "close") / nullif("close", 0) AS gain,
      {_RETURN_EXPR} AS stock_return
    FROM stocks {DATE_WINDOW}
  ) LEFT JOIN kospi USING (dt)
),
ranked AS (
  SELECT *,
    if(rs IS NULL, NULL, row_number() OVER (PARTITION BY dt ORDER BY rs DESC NULLS LAST, code))
      AS place,
    if(rs IS NULL, NULL, 1 + 98 * (rank() OVER (PARTITION BY dt ORDER BY rs NULLS LAST) - 1)
      // greatest(count(rs) OVER (PARTITION BY dt) - 1, 1)) AS rating
  FROM history
),
on_latest AS (FROM history WHERE dt = (SELECT max(dt) FROM stocks)),
on_shared AS (FROM history WHERE dt = (SELECT max(dt) FROM stocks JOIN kospi USING (dt))),
snapshot AS (
  SELECT on_latest.* EXCLUDE (rs), on_shared.rs,
    if(on_shared.rs IS NULL, NULL, row_number() OVER (ORDER BY on_shared.rs DESC NULLS LAST, code))
      AS place
  FROM on_latest LEFT JOIN on_shared USING (code)
)"""

MARKET_CTES = f"{BAR_CTES}, {FACTOR_CTES}"

RULES = {
    "r1": '"close" > sma150 AND "close" > sma200',
    "r2": "sma150 > sma200",
    "r3": "sma_momentum > 0",
    "r4": "sma50 > sma150 AND sma50 > sma200",
    "r5": '"close" > sma50',
    "r6": '"close" > 1.3 * low52',
    "r7": '"close" > 0.75 * high52 AND "close" < 1.25 * high52',
    "r8": "place <= 99",
}


def combine_rules_except(*excluded: str) -> str:
    """Combine all rules not in ``excluded`` with ``AND``."""
    return " AND ".join(rule for name, rule in RULES.items() if name not in excluded)


LATEST_PICKS = f"SELECT dt, code, {FACTOR_COLUMNS}, rs FROM snapshot WHERE {combine_rules_except()}"

UPDATE_CTES = f"""
updates AS (
  SELECT DISTINCT dt, code, seq, fetched_at,
    CAST(COLUMNS(['open', 'high', 'low', 'close', 'volume', 'volume_valued']) AS DOUBLE)
  FROM bar_updates
),
last_updates AS (FROM updates QUALIFY seq = max(seq) OVER (PARTITION BY dt, code)),
updated_stocks AS (
  SELECT dt, code, {OHLCV_COLUMNS} FROM last_updates
  UNION ALL FROM stored_stocks ANTI JOIN last_updates USING (dt, code)
)"""


def iso_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict ``yyyy-MM-dd`` date, yielding NULL if invalid."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"if({is_iso}, try_cast({expr} AS DATE), NULL)"


def _record_array_sql(json_key: str) -> str:
    document = "if(json_valid(body), body, NULL)"
    return (
        f"if(json_type({document}, '$.{json_key}') = 'ARRAY', "
        f"json_extract({document}, '$.{json_key}[*]'), NULL)"
    )


HOLIDAYS_CTE = f"""
holidays AS (
  SELECT DISTINCT dt FROM (
    SELECT {iso_date_sql("(entry ->> 'calnd_dd_dy')")} AS dt
    FROM (SELECT unnest({_record_array_sql("block1")}) AS entry FROM holiday_responses)
  ) WHERE dt IS NOT NULL
)"""

IS_TRADING_DAY = "(isodow(dt) < 6 AND dt NOT IN (SELECT dt FROM holidays))"

RESPONSE_CTES = f"""
responses AS (
  SELECT 'stock' AS kind, seq, dt, status, {_record_array_sql("OutBlock_1")} AS entries, deliveries
  FROM (SELECT seq, dt, status, body, count(*) AS deliveries FROM stock_responses GROUP BY ALL)
  UNION ALL
  SELECT 'index', seq, dt, status, {_record_array_sql("output")}, deliveries
  FROM (SELECT seq, dt, status, body, count(*) AS deliveries FROM index_responses GROUP BY ALL)
),
record_texts AS (
  SELECT kind, seq, record_no, dt, status,
    if(kind = 'stock', entry ->> 'ISU_SRT_CD', 'kospi') AS code,
    entry ->> 'MKT_NM' AS market,
    if(kind = 'stock',
      entry ->> ['TDD_OPNPRC', 'TDD_HGPRC', 'TDD_LWPRC', 'TDD_CLSPRC', 'ACC_TRDVOL', 'ACC_TRDVAL'],
      entry ->> ['OPNPRC_IDX', 'HGPRC_IDX', 'LWPRC_IDX', 'CLSPRC_IDX', 'ACC_TRDVOL', 'ACC_TRDVAL']
    ) AS texts
  FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS record_no FROM responses
  )
  WHERE kind = 'stock' OR (entry ->> 'IDX_NM') = '코스피'
),
records AS (
  SELECT *, numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS "close",
    numbers[5] AS volume, numbers[6] AS volume_valued,
    list_count(texts) - list_count(numbers) AS bad_figures
  FROM (
    SELECT *, [
      if(regexp_full_match(replace(t, ',', ''), '-?[0-9]+(\\.[0-9]+)?'),
         try_cast(replace(t, ',', '') AS DOUBLE), NULL) FOR t IN texts
    ] AS numbers
    FROM record_texts
  )
),
bad_records AS (FROM records WHERE code IS NULL OR bad_figures > 0),
sound_records AS (FROM records ANTI JOIN bad_records USING (kind, seq) WHERE status = 200),
readable_stock_records AS (FROM records WHERE kind = 'stock' AND status = 200 AND code IS NOT NULL),
newest_bars AS (
  SELECT kind, dt, code, {OHLCV_COLUMNS} FROM sound_records
  QUALIFY row_number() OVER (PARTITION BY kind, dt, code ORDER BY seq DESC, record_no DESC) = 1
)"""


def build_load_ctes(date_filter: str) -> str:
    """Build CTEs that upsert the bars of trading days matching ``date_filter`` into stored bars.

    ``batch`` holds the incoming bars; ``loaded``, ``stocks`` and ``indexes`` hold the result.
    """
    return f"""{STORED_CTES}, {HOLIDAYS_CTE}, {RESPONSE_CTES},
batch AS (FROM newest_bars WHERE {IS_TRADING_DAY} AND {date_filter}),
loaded AS (FROM batch UNION ALL FROM stored ANTI JOIN batch USING (kind, dt, code)),
stocks AS (SELECT * EXCLUDE (kind) FROM loaded WHERE kind = 'stock'),
indexes AS (SELECT * EXCLUDE (kind) FROM loaded WHERE kind = 'index')"""
