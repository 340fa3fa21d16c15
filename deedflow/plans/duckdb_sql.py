"""DuckDB SQL stating what each job returns, over the landed tables
registered as views under their own names.  Used by the test suite to
check the Spark jobs; the decoders here are written independently (regular
expressions instead of position arithmetic) so the two cannot share a bug.
"""

from __future__ import annotations

from deedflow.schema import TRANSACTION_FIELDS

_DIGITS = "一二三四五六七八九"


def _floor(x: str) -> str:
    """Floor-count rule in DuckDB SQL for the text expression ``x``."""
    t = f"replace({x}, '層', '')"
    d = f"[{_DIGITS}]"
    hundreds = (
        f"CASE WHEN strpos({t}, '百') = 0 THEN 0 "
        f"WHEN regexp_matches({t}, '^[^百]*?{d}百') THEN 100 * strpos('{_DIGITS}', regexp_extract({t}, '^[^百]*?({d})百', 1)) "
        f"ELSE NULL END"
    )
    tens = (
        f"CASE WHEN strpos({t}, '十') = 0 THEN 0 "
        f"WHEN regexp_matches({t}, '^[^十]*?{d}十') THEN 10 * strpos('{_DIGITS}', regexp_extract({t}, '^[^十]*?({d})十', 1)) "
        f"ELSE 10 END"
    )
    units = f"CASE WHEN regexp_matches({t}, '{d}$') THEN strpos('{_DIGITS}', regexp_extract({t}, '({d})$', 1)) ELSE 0 END"
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' THEN 0 WHEN {t} = '' THEN NULL "
        f"ELSE CAST(({hundreds}) + ({tens}) + ({units}) AS INTEGER) END)"
    )


def _first_token(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE split_part({x}, '層', 1) END)"


def _roc_text(x: str) -> str:
    p = f"lpad({x}, 7, '0')"
    return (
        f"(CASE WHEN regexp_full_match(coalesce({x}, ''), '[0-9]{{6,7}}') THEN "
        f"CAST(CAST(substr({p}, 1, 3) AS INTEGER) + 1911 AS VARCHAR) || '-' || substr({p}, 4, 2) || '-' || substr({p}, 6, 2) "
        f"END)"
    )


def _roc_date(x: str) -> str:
    return f"TRY_CAST({_roc_text(x)} AS DATE)"


def _typed(i: int, dtype: str) -> str:
    f = f"f[{i + 1}]"
    if dtype in ("int", "bigint"):
        return f"(CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {dtype.upper()}) END)"
    if dtype == "double":
        return f"(CASE WHEN regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({f} AS DOUBLE) END)"
    return f


TYPED_COLUMNS = ",\n  ".join(f"{_typed(i, t.simpleString())} AS {n}" for i, (n, t) in enumerate(TRANSACTION_FIELDS))
TYPED_NAMES = ", ".join(n for n, _ in TRANSACTION_FIELDS)

# Cleaned lines, file heads, parsed data lines, manifest listings.
BASE_CTES = rf"""
cl AS (
  SELECT release, file_name, line_no, line, landed_at,
         regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r$', '') AS clean
  FROM deal_lines
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY release, file_name ORDER BY line_no) AS rn FROM cl
),
heads AS (
  SELECT release, file_name, count(*) AS n_lines, min(line_no) AS first_no,
         max(clean) FILTER (WHERE rn = 1) AS h1, max(clean) FILTER (WHERE rn = 2) AS h2
  FROM ranked GROUP BY release, file_name
),
kept_lines AS (
  SELECT c.* FROM cl c JOIN heads h USING (release, file_name)
  WHERE c.clean IS DISTINCT FROM h.h1 AND c.clean IS DISTINCT FROM h.h2
),
parsed AS (
  SELECT release, file_name, line_no, line, landed_at, clean,
         list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"?|[^,]*)', 1),
           lambda t: nullif(CASE WHEN t LIKE '"%' THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"?$', 1), '""', '"')
                            ELSE t END, '')) AS f
  FROM kept_lines
),
data AS (
  SELECT release, file_name, line_no, line, landed_at,
  {TYPED_COLUMNS}
  FROM parsed
),
mf AS (
  SELECT release, line_no, string_split(regexp_replace(line, '\r$', ''), ',')[1] AS file_name,
         string_split(regexp_replace(line, '\r$', ''), ',')[3] AS description
  FROM manifest_lines
),
first_city AS (
  SELECT release, file_name, first(substr(description, 1, 3) ORDER BY line_no) AS city
  FROM mf GROUP BY release, file_name
),
dc AS (
  SELECT d.*, fc.city FROM data d JOIN first_city fc USING (release, file_name)
),
strict AS (
  SELECT *, {_floor('total_floor')} AS total_floor_trans, {_roc_date('trans_date')} AS date
  FROM dc
  WHERE district IS NOT NULL AND main_use = '住家用' AND starts_with(building_state, '住宅大樓')
    AND {_floor('total_floor')} >= 13
)"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTES}\n{body}"


HEAD_LINES_SQL = """
SELECT release, file_name, CAST(rn AS INTEGER) AS rank, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY release, file_name ORDER BY line_no) AS rn FROM deal_lines
) WHERE rn <= 2
"""

FILE_INDEX_SQL = _with("""
SELECT r.release, r.file_name, max(r.line) FILTER (WHERE rn = 1) AS head_1, max(r.line) FILTER (WHERE rn = 2) AS head_2,
       count(*) AS n_lines, any_value(fc.city) AS city
FROM ranked r JOIN first_city fc USING (release, file_name) GROUP BY r.release, r.file_name""")

DROP_HEADER_LINES_SQL = _with("SELECT release, file_name, line_no, line FROM kept_lines")

SCAN_CSV_TYPED_SQL = _with(rf"""
SELECT release, file_name, line_no,
  {TYPED_COLUMNS}
FROM (
  SELECT release, file_name, line_no,
         list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"?|[^,]*)', 1),
           lambda t: nullif(CASE WHEN t LIKE '"%' THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"?$', 1), '""', '"')
                            ELSE t END, '')) AS f
  FROM cl)""")

SPLIT_FIELDS_SQL = _with("""
SELECT release, file_name, line_no, string_split(clean, ',') AS fields,
       CAST(len(string_split(clean, ',')) AS INTEGER) AS n_fields
FROM kept_lines""")

SCAN_MANIFEST_SQL = _with("SELECT release, line_no, file_name, description FROM mf")

CITY_FROM_DESCRIPTION_SQL = _with(
    "SELECT release, line_no, substr(description, 1, 3) AS city FROM mf WHERE description IS NOT NULL"
)

JOIN_MANIFEST_CITY_SQL = _with("""
SELECT d.release, d.file_name, d.line_no, fc.city
FROM deal_lines d JOIN first_city fc USING (release, file_name)""")

MANIFEST_FOR_FILES_SQL = _with("""
SELECT h.release, h.file_name,
  (SELECT last(substr(m.description, 1, 3) ORDER BY m.line_no) FROM mf m
   WHERE m.release = h.release AND m.file_name = h.file_name) AS city
FROM heads h""")

MANIFEST_COVERAGE_SQL = _with("""
, listed AS (
  SELECT release, file_name, count(*) AS n_listings, count(DISTINCT substr(description, 1, 3)) AS n_cities
  FROM mf WHERE file_name NOT IN ('', 'name') GROUP BY ALL
), landed AS (SELECT DISTINCT release, file_name FROM deal_lines)
SELECT release, file_name, l.release IS NOT NULL AS in_feed,
       coalesce(n_listings, 0) AS n_listings, coalesce(n_cities, 0) AS n_cities,
       CASE WHEN l.release IS NOT NULL AND coalesce(n_listings, 0) = 0 THEN 'unlisted'
            WHEN coalesce(n_cities, 0) > 1 THEN 'conflict'
            WHEN coalesce(n_listings, 0) > 1 THEN 'repeated'
            WHEN l.release IS NULL THEN 'not_landed' ELSE 'ok' END AS status
FROM landed l FULL OUTER JOIN listed s USING (release, file_name)""".replace("\n, listed", "listed", 1)).replace(
    ")\nlisted AS", "),\nlisted AS"
)

CITY_NAME_VARIANTS_SQL = _with("""
SELECT file_name, list_sort(list(DISTINCT city)) AS cities, count(DISTINCT release) AS n_releases
FROM (SELECT release, file_name, first(substr(description, 1, 3) ORDER BY line_no) AS city
      FROM mf WHERE file_name NOT IN ('', 'name') GROUP BY ALL)
GROUP BY file_name HAVING count(DISTINCT city) > 1""")

SCAN_DIRECTORY_SQL = """
SELECT release, file_name, count(*) AS n_lines, min(line_no) AS first_line_no
FROM deal_lines WHERE file_name <> 'manifest.csv' GROUP BY ALL"""

SCAN_RELEASE_SQL = "SELECT release, file_name, line_no, line, landed_at FROM deal_lines WHERE release = '108S2'"

SELECT_FILES_SQL = """
SELECT release, file_name, line_no, line, landed_at FROM deal_lines
WHERE file_name IN ('a_deals_a.csv', 'b_deals_a.csv', 'e_deals_a.csv', 'f_deals_a.csv', 'h_deals_a.csv')"""

SCAN_CSV_STAGED_SQL = """
SELECT * FROM staged_deals
WHERE NOT coalesce(district = 'district' AND trans_date = 'trans_date' AND serial_num = 'serial_num', false)"""

RELEASE_CATALOG_SQL = """
SELECT release,
  CASE WHEN release = 'curr' THEN 'curr'
       WHEN regexp_full_match(release, '[0-9]{3}S[1-4]') THEN 'hist_season'
       WHEN regexp_full_match(release, '[0-9]{8}') AND TRY_STRPTIME(release, '%Y%m%d') IS NOT NULL THEN 'hist_date'
  END AS mode,
  CASE WHEN regexp_full_match(release, '[0-9]{3}S[1-4]') THEN CAST(substr(release, 1, 3) AS INTEGER) END AS roc_year,
  CASE WHEN regexp_full_match(release, '[0-9]{3}S[1-4]') THEN CAST(substr(release, 5, 1) AS INTEGER) END AS season,
  CASE WHEN regexp_full_match(release, '[0-9]{8}') THEN CAST(TRY_STRPTIME(release, '%Y%m%d') AS DATE) END AS pub_date,
  CASE WHEN regexp_full_match(release, '[0-9]{3}S[1-4]') THEN CAST(substr(release, 1, 3) AS INTEGER) + 1911
       WHEN regexp_full_match(release, '[0-9]{8}') THEN CAST(year(TRY_STRPTIME(release, '%Y%m%d')) AS INTEGER) END
    AS gregorian_year
FROM (SELECT release FROM deal_lines UNION SELECT release FROM manifest_lines UNION SELECT release FROM release_archives)"""

FLOOR_COUNTS_SQL = _with(f"SELECT release, file_name, line_no, total_floor, {_floor('total_floor')} AS floors FROM data")

FLOOR_COUNTS_FIRST_TOKEN_SQL = _with(
    f"SELECT release, file_name, line_no, total_floor, {_floor(_first_token('total_floor'))} AS floors_first FROM data"
)

ROC_DATES_SQL = _with(f"SELECT release, file_name, line_no, trans_date, {_roc_date('trans_date')} AS date FROM data")

ROC_DATE_TEXT_SQL = _with(
    f"SELECT release, file_name, line_no, trans_date, {_roc_text('trans_date')} AS date_text FROM data"
)

ROC_DATE_PARTS_SQL = _with(f"""
SELECT release, file_name, line_no, trans_date,
  CASE WHEN {_roc_text('trans_date')} IS NOT NULL THEN CAST(substr(lpad(trans_date, 7, '0'), 1, 3) AS INTEGER) + 1911 END AS year,
  CASE WHEN {_roc_text('trans_date')} IS NOT NULL THEN substr(lpad(trans_date, 7, '0'), 4, 2) END AS month,
  CASE WHEN {_roc_text('trans_date')} IS NOT NULL THEN substr(lpad(trans_date, 7, '0'), 6, 2) END AS day
FROM data""")

PARSE_DATES_SQL = _with(f"""
SELECT release, file_name, line_no, date_text,
  CAST(TRY_CAST(date_text AS DATE) AS TIMESTAMP) AS parsed
FROM (SELECT release, file_name, line_no, {_roc_text('trans_date')} AS date_text FROM data)""")

FORMAT_DATES_SQL = _with(f"""
SELECT release, file_name, line_no, date, strftime(date, '%Y%m%d') AS formatted
FROM (SELECT release, file_name, line_no, {_roc_date('trans_date')} AS date FROM data)""")

CLEAN_NOTES_SQL = _with("SELECT release, file_name, line_no, note, replace(note, ',', '') AS note_clean FROM data")

NORMALIZE_TRANSACTIONS_SQL = _with(f"""
SELECT release, file_name, line_no, {TYPED_NAMES},
  {_floor('total_floor')} AS total_floor_trans, {_roc_date('trans_date')} AS date
FROM data WHERE district IS NOT NULL""")

FILTER_TOWERS_STRICT_SQL = _with("""
SELECT release, file_name, line_no, district, building_state, main_use, total_floor, total_floor_trans, date, serial_num
FROM strict""")

_BOUND = """
bound AS (
  SELECT p.release, p.file_name, p.line_no,
    coalesce(p.f[list_position(string_split(h.h1, ','), '鄉鎮市區')], '') AS district,
    coalesce(p.f[list_position(string_split(h.h1, ','), '交易年月日')], '') AS trans_date,
    coalesce(p.f[list_position(string_split(h.h1, ','), '總樓層數')], '') AS total_floor,
    coalesce(p.f[list_position(string_split(h.h1, ','), '建物型態')], '') AS building_state,
    coalesce(p.f[list_position(string_split(h.h1, ','), '主要用途')], '') AS main_use,
    coalesce(p.f[list_position(string_split(h.h1, ','), '備註')], '') AS note,
    p.f
  FROM parsed p JOIN heads h USING (release, file_name)
),
contains AS (
  SELECT *, """ + _floor(_first_token("total_floor")) + """ AS floors_first FROM bound
  WHERE contains(building_state, '住宅大樓') AND contains(main_use, '住家用')
    AND """ + _floor(_first_token("total_floor")) + """ >= 13
)"""


def _with_bound(body: str) -> str:
    return f"WITH {BASE_CTES},{_BOUND}\n{body}"


BIND_HEADER_SQL = _with_bound(
    "SELECT release, file_name, line_no, district, trans_date, total_floor, building_state, main_use, note FROM bound"
)

FILTER_TOWERS_CONTAINS_SQL = _with_bound("""
SELECT release, file_name, line_no, district, trans_date, total_floor, floors_first, building_state, main_use
FROM contains""")

VARIANT_DISAGREEMENTS_SQL = _with_bound("""
SELECT b.release, b.file_name, b.line_no,
  CASE WHEN s.line_no IS NOT NULL THEN 'strict' ELSE 'contains' END AS kept_by,
  b.district, b.total_floor, b.building_state, b.main_use
FROM bound b
LEFT JOIN (SELECT release, file_name, line_no FROM data
           WHERE district IS NOT NULL AND main_use = '住家用' AND starts_with(building_state, '住宅大樓')
             AND """ + _floor("total_floor") + """ >= 13) s USING (release, file_name, line_no)
LEFT JOIN contains c USING (release, file_name, line_no)
WHERE (s.line_no IS NULL) <> (c.line_no IS NULL)""")

UNDECODABLE_VALUES_SQL = _with(f"""
SELECT 'total_floor' AS "column", total_floor AS value, count(*) AS n FROM data
WHERE total_floor IS NOT NULL AND coalesce({_floor('total_floor')}, 0) = 0 GROUP BY ALL
UNION ALL
SELECT 'trans_date', trans_date, count(*) FROM data
WHERE trans_date IS NOT NULL AND {_roc_date('trans_date')} IS NULL GROUP BY ALL""")

HEADER_DRIFT_SQL = _with("""
SELECT * FROM (
  SELECT release, file_name, CAST(len(string_split(h1, ',')) AS INTEGER) AS n_fields,
    CAST(nullif(list_position(string_split(h1, ','), '鄉鎮市區'), 0) - 1 AS INTEGER) AS pos_district,
    CAST(nullif(list_position(string_split(h1, ','), '交易年月日'), 0) - 1 AS INTEGER) AS pos_date,
    CAST(nullif(list_position(string_split(h1, ','), '總樓層數'), 0) - 1 AS INTEGER) AS pos_floors,
    CAST(nullif(list_position(string_split(h1, ','), '建物型態'), 0) - 1 AS INTEGER) AS pos_state,
    CAST(nullif(list_position(string_split(h1, ','), '主要用途'), 0) - 1 AS INTEGER) AS pos_use
  FROM heads)
WHERE n_fields <> 28 OR pos_district IS DISTINCT FROM 0 OR pos_date IS DISTINCT FROM 7
   OR pos_floors IS DISTINCT FROM 10 OR pos_state IS DISTINCT FROM 11 OR pos_use IS DISTINCT FROM 12""")

FEED_QUALITY_REPORT_SQL = _with("""
, allp AS (
  SELECT c.release, c.file_name, c.line,
    (c.clean IS NOT DISTINCT FROM h.h1 OR c.clean IS NOT DISTINCT FROM h.h2) AS is_header,
    len(regexp_extract_all(',' || c.clean, ',("(?:[^"]|"")*"?|[^,]*)', 1)) AS nf,
    len(string_split(h.h1, ',')) AS width
  FROM cl c JOIN heads h USING (release, file_name)
), d AS (
  SELECT release, file_name, count(*) FILTER (WHERE district IS NULL) AS n_no_district,
    count(*) FILTER (WHERE """ + _roc_date("trans_date") + """ IS NULL) AS n_bad_date,
    count(*) FILTER (WHERE """ + _floor("total_floor") + """ IS NULL
                     OR (total_floor IS NOT NULL AND """ + _floor("total_floor") + """ = 0)) AS n_bad_floor
  FROM data GROUP BY ALL
)
SELECT a.release, a.file_name, count(*) AS n_lines, count(*) FILTER (WHERE is_header) AS n_header,
  count(*) FILTER (WHERE NOT is_header) AS n_data,
  count(*) FILTER (WHERE NOT is_header AND nf < 28) AS n_short,
  count(*) FILTER (WHERE NOT is_header AND nf > width) AS n_long,
  coalesce(any_value(d.n_no_district), 0) AS n_no_district, coalesce(any_value(d.n_bad_date), 0) AS n_bad_date,
  coalesce(any_value(d.n_bad_floor), 0) AS n_bad_floor,
  count(*) FILTER (WHERE starts_with(line, chr(65279))) AS n_bom,
  count(*) FILTER (WHERE suffix(line, chr(13))) AS n_crlf
FROM allp a LEFT JOIN d USING (release, file_name) GROUP BY a.release, a.file_name""".replace("\n, allp", ",\nallp", 1))

DUPLICATE_LINES_SQL = _with("""
SELECT clean AS line, count(*) AS n, count(DISTINCT (release, file_name)) AS n_files
FROM kept_lines GROUP BY clean HAVING count(*) >= 2""")

RELEASE_OVERLAP_SQL = _with("""
SELECT serial_num, count(DISTINCT release) AS n_releases, list_sort(list(DISTINCT release)) AS releases,
  count(*) AS n_lines, count(DISTINCT unit_price_NTD) AS n_unit_prices
FROM data WHERE serial_num IS NOT NULL GROUP BY serial_num HAVING count(DISTINCT release) >= 2""")

UNIT_PRICE_BY_DISTRICT_SQL = _with("""
SELECT city, district, count(*) AS n, avg(unit_price_NTD) AS avg_unit_price,
  min(unit_price_NTD) AS min_unit_price, max(unit_price_NTD) AS max_unit_price
FROM dc WHERE district IS NOT NULL AND unit_price_NTD > 0 GROUP BY ALL""")

PRICE_OUTLIERS_SQL = _with("""
, p AS (SELECT * FROM dc WHERE district IS NOT NULL AND unit_price_NTD > 0),
g AS (SELECT city, district, median(unit_price_NTD) AS m FROM p GROUP BY ALL HAVING count(*) >= 20),
dv AS (SELECT p.*, g.m, abs(p.unit_price_NTD - g.m) AS dev FROM p JOIN g USING (city, district)),
md AS (SELECT city, district, median(dev) AS mad FROM dv GROUP BY ALL)
SELECT release, file_name, line_no, city, district, unit_price_NTD, CAST(m AS DOUBLE) AS median,
  CAST(mad AS DOUBLE) AS mad, dev / mad AS score
FROM dv JOIN md USING (city, district) WHERE mad > 0 AND dev > 5 * mad""".replace("\n, p AS", ",\np AS", 1))

FLOOR_DISTRIBUTION_BY_CITY_SQL = _with(f"""
SELECT city, {_floor('total_floor')} AS floors, count(*) AS n FROM dc GROUP BY ALL""")

TOWER_SHARE_BY_CITY_YEAR_SQL = _with(f"""
SELECT city, CAST(year(d) AS INTEGER) AS year, count(*) AS n_residential,
  count(*) FILTER (WHERE starts_with(building_state, '住宅大樓') AND {_floor('total_floor')} >= 13) AS n_tower,
  count(*) FILTER (WHERE starts_with(building_state, '住宅大樓') AND {_floor('total_floor')} >= 13) / count(*) AS share
FROM (SELECT *, {_roc_date('trans_date')} AS d FROM dc)
WHERE district IS NOT NULL AND main_use = '住家用' AND d IS NOT NULL GROUP BY ALL""")

_EVENTS = """
events AS (
  SELECT city, date, list({'district': district, 'building_state': building_state}
                          ORDER BY district, building_state) AS events
  FROM strict GROUP BY city, date
)"""

EVENTS_BY_CITY_DATE_SQL = f"WITH {BASE_CTES},{_EVENTS}\n" + (
    "SELECT city, date, events, CAST(len(events) AS INTEGER) AS n_events FROM events"
)

TIMELINE_BY_CITY_SQL = f"WITH {BASE_CTES},{_EVENTS}\n" + """
SELECT city, list({'date': date, 'events': events} ORDER BY date NULLS LAST) AS time_slots FROM events GROUP BY city"""

DISTINCT_EVENTS_SQL = _with("SELECT DISTINCT city, date, district, building_state FROM strict")

ORDER_BY_DATE_SQL = _with("""
SELECT release, file_name, line_no, city, date, district, building_state,
  row_number() OVER (ORDER BY date NULLS LAST, city NULLS FIRST, district NULLS FIRST, building_state NULLS FIRST,
                     release, file_name, line_no) AS pos
FROM strict""")

_DRAW = "CAST(('0x' || substr(md5('1:' || city), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0"

RANDOM_SPLIT_SQL = _with(f"""
SELECT city, {_DRAW} AS draw, CASE WHEN {_DRAW} < 0.5 THEN 1 ELSE 2 END AS shard
FROM (SELECT DISTINCT city FROM strict)""")


def _timeline_of(kept: str) -> str:
    return f"""
SELECT city, list({{'date': date, 'events': events}} ORDER BY date) AS time_slots,
  CASE WHEN {_DRAW} < 0.5 THEN 1 ELSE 2 END AS shard
FROM (
  SELECT city, date, list({{'district': district, 'building_state': building_state}}
                          ORDER BY district, building_state) AS events
  FROM ({kept}) GROUP BY city, date)
GROUP BY city"""


TOWER_TIMELINE_LENIENT_SQL = _with(_timeline_of("SELECT * FROM strict WHERE date IS NOT NULL"))

TOWER_TIMELINE_BY_YEAR_SQL = _with("""
SELECT city, CAST(year(date) AS INTEGER) AS year,
  list({'date': date, 'events': events} ORDER BY date) AS time_slots
FROM (
  SELECT city, date, list({'district': district, 'building_state': building_state}
                          ORDER BY district, building_state) AS events
  FROM strict WHERE date IS NOT NULL GROUP BY city, date)
GROUP BY city, year(date)""")

_STAGED_STRICT = f"""
SELECT city, {_roc_date('trans_date')} AS date, district, building_state FROM staged_deals
WHERE NOT coalesce(district = 'district' AND trans_date = 'trans_date' AND serial_num = 'serial_num', false)
  AND district IS NOT NULL AND main_use = '住家用' AND starts_with(building_state, '住宅大樓')
  AND {_floor('total_floor')} >= 13"""

TOWER_TIMELINE_STAGED_SQL = _timeline_of(_STAGED_STRICT)

TOWER_TIMELINE_STAGED_HEADER_SQL = _timeline_of(f"""
SELECT city, {_roc_text("coalesce(trans_date, '')")} AS date, coalesce(district, '') AS district,
  coalesce(building_state, '') AS building_state FROM staged_deals
WHERE NOT coalesce(district = 'district' AND trans_date = 'trans_date' AND serial_num = 'serial_num', false)
  AND contains(coalesce(building_state, ''), '住宅大樓') AND contains(coalesce(main_use, ''), '住家用')
  AND {_floor(_first_token("coalesce(total_floor, '')"))} >= 13""")

FULL_HISTORY_TIMELINE_SQL = _with(_timeline_of(
    "SELECT city, date, district, building_state FROM strict WHERE date IS NOT NULL "
    f"UNION ALL SELECT * FROM ({_STAGED_STRICT}) WHERE date IS NOT NULL"
))

_MONTHLY = """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_events,
  count(DISTINCT district) AS n_districts
FROM strict WHERE date IS NOT NULL GROUP BY ALL"""

TOWER_COUNTS_BY_CITY_MONTH_SQL = _with(_MONTHLY)

TOWER_RUNNING_TOTALS_SQL = _with(f"""
SELECT city, month, n_events, CAST(sum(n_events) OVER (PARTITION BY city ORDER BY month) AS BIGINT) AS cumulative
FROM ({_MONTHLY})""")

TOP_TOWER_DISTRICTS_SQL = _with("""
SELECT city, CAST(rank AS INTEGER) AS rank, district, n FROM (
  SELECT city, district, n, row_number() OVER (PARTITION BY city ORDER BY n DESC, district) AS rank
  FROM (SELECT city, district, count(*) AS n FROM strict WHERE date IS NOT NULL GROUP BY ALL))
WHERE rank <= 5""")

UNION_FEEDS_SQL = _with(f"""
SELECT 'staged' AS source, release, file_name, {TYPED_NAMES}, city FROM staged_deals
UNION ALL
SELECT 'raw', release, file_name, {TYPED_NAMES}, city FROM dc""")

LINK_SAME_PROPERTY_SQL = _with("""
, edges AS (
  SELECT DISTINCT serial_num, city, trim(address, ' ') AS address FROM dc
  WHERE serial_num IS NOT NULL AND coalesce(trim(address, ' '), '') <> ''
),
pairs AS (
  SELECT DISTINCT a.serial_num AS s, b.serial_num AS t FROM edges a JOIN edges b USING (city, address)
),
reach(s, t) AS (
  SELECT s, t FROM pairs
  UNION
  SELECT r.s, p.t FROM reach r JOIN pairs p ON r.t = p.s
),
grp AS (SELECT s AS serial_num, min(t) AS group_id FROM reach GROUP BY s)
SELECT serial_num, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp""".replace(
    "\n, edges AS", ",\nedges AS", 1)).replace("WITH ", "WITH RECURSIVE ", 1)

MERGE_RELEASE_INTO_HISTORY_SQL = _with("""
, ordered AS (
  SELECT *,
    CASE WHEN release = 'curr' THEN 2
         WHEN regexp_full_match(release, '[0-9]{3}S[1-4]') OR TRY_STRPTIME(release, '%Y%m%d') IS NOT NULL THEN 1
         ELSE 0 END AS r_rank,
    CASE WHEN regexp_full_match(release, '[0-9]{3}S[1-4]')
           THEN make_date(CAST(substr(release, 1, 3) AS INTEGER) + 1911, CAST(substr(release, 5, 1) AS INTEGER) * 3, 1)
                + INTERVAL 1 MONTH
         WHEN regexp_full_match(release, '[0-9]{8}') THEN CAST(TRY_STRPTIME(release, '%Y%m%d') AS DATE) END AS r_day
  FROM dc WHERE serial_num IS NOT NULL
)
SELECT serial_num,
  arg_max_null(release, (r_rank, r_day, release, line_no)) AS release,
  arg_max_null(file_name, (r_rank, r_day, release, line_no)) AS file_name,
  arg_max_null(line_no, (r_rank, r_day, release, line_no)) AS line_no,
  arg_max_null(city, (r_rank, r_day, release, line_no)) AS city,
  arg_max_null(district, (r_rank, r_day, release, line_no)) AS district,
  arg_max_null(trans_date, (r_rank, r_day, release, line_no)) AS trans_date,
  arg_max_null(total_floor, (r_rank, r_day, release, line_no)) AS total_floor,
  arg_max_null(building_state, (r_rank, r_day, release, line_no)) AS building_state,
  arg_max_null(main_use, (r_rank, r_day, release, line_no)) AS main_use,
  arg_max_null(unit_price_NTD, (r_rank, r_day, release, line_no)) AS unit_price_NTD,
  arg_max_null(total_price_NTD, (r_rank, r_day, release, line_no)) AS total_price_NTD,
  count(*) AS n_versions
FROM ordered GROUP BY serial_num""".replace("\n, ordered AS", ",\nordered AS", 1))

TOWER_UNIT_PRICE_BY_CITY_MONTH_SQL = _with("""
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n,
  CAST(quantile_cont(unit_price_NTD, 0.5) AS DOUBLE) AS median_unit_price, avg(unit_price_NTD) AS avg_unit_price
FROM strict WHERE date IS NOT NULL AND unit_price_NTD > 0 GROUP BY ALL""")

SALES_BY_RELEASE_CITY_SQL = _with(f"""
SELECT release, city, count(*) AS n_lines, count(district) AS n_with_district,
  count(*) FILTER (WHERE district IS NOT NULL AND main_use = '住家用' AND starts_with(building_state, '住宅大樓')
                   AND {_floor('total_floor')} >= 13) AS n_kept,
  count(*) FILTER (WHERE district IS NOT NULL AND main_use = '住家用' AND starts_with(building_state, '住宅大樓')
                   AND {_floor('total_floor')} >= 13 AND {_roc_date('trans_date')} IS NULL) AS n_kept_bad_date
FROM dc GROUP BY release, city""")

REPORTING_LAG_BY_CITY_MONTH_SQL = _with(f"""
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY serial_num ORDER BY landed_at, release, file_name, line_no) AS nth
  FROM dc WHERE serial_num IS NOT NULL
),
lags AS (
  SELECT city, CAST(date_trunc('month', {_roc_date('trans_date')}) AS DATE) AS month,
    date_diff('month', {_roc_date('trans_date')}, CAST(landed_at AS DATE)) AS lag_months, count(*) AS n_new
  FROM firsts WHERE nth = 1 AND {_roc_date('trans_date')} IS NOT NULL GROUP BY ALL
)
SELECT city, month, lag_months, n_new,
  CAST(sum(n_new) OVER (PARTITION BY city, month ORDER BY lag_months) AS BIGINT) AS n_known,
  sum(n_new) OVER (PARTITION BY city, month ORDER BY lag_months) / sum(n_new) OVER (PARTITION BY city, month) AS share
FROM lags""".replace("\n, firsts AS", ",\nfirsts AS", 1))
