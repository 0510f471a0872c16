"""DuckDB statements of what the photo queries return, over the same tables.

Each constant is an independent statement of one query's result, written in
plain SQL; the tests run it on DuckDB and compare with the Spark query.
"""

# Geotagged rows with a row id (rows may repeat), parsed coordinates.
_GEO = r"""
numbered AS (SELECT row_number() OVER () AS rid, * FROM photos),
geo AS (
  SELECT *, CAST(trim(longitude) AS DOUBLE) AS lon, CAST(trim(latitude) AS DOUBLE) AS lat
  FROM numbered
  WHERE longitude <> '' AND latitude <> ''
    AND regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
    AND regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
),
matched AS (
  SELECT g.*, r.region_id, r.code,
         sqrt((r.centre_lat - g.lat) * (r.centre_lat - g.lat) + (r.centre_lon - g.lon) * (r.centre_lon - g.lon)) AS distance
  FROM geo g JOIN regions r
    ON r.min_lon <= g.lon AND g.lon <= r.max_lon AND r.min_lat <= g.lat AND g.lat <= r.max_lat
  WHERE NOT isnan(g.lon) AND NOT isnan(g.lat)
),
assigned AS (
  SELECT * FROM matched QUALIFY row_number() OVER (PARTITION BY rid ORDER BY distance, region_id) = 1
)"""

# URL decoding as Java does it: '+' is a space, a malformed escape fails the
# field (NULL), a lone UTF-8 lead byte becomes U+FFFD.
def _decoded(field: str) -> str:
    return (
        f"CASE WHEN regexp_matches({field}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL "
        f"ELSE url_decode(regexp_replace(replace({field}, '+', ' '), "
        f"'%[C-Fc-f][0-9A-Fa-f]([^%]|$)', '%EF%BF%BD\\1', 'g')) END"
    )


def _tags_from(source: str, keep: str) -> str:
    return rf"""
joined_{source} AS (
  SELECT {keep}, {_decoded('user_tags')} || ',' || {_decoded('machine_tags')} AS j FROM {source}
),
arr_{source} AS (
  SELECT {keep}, CASE WHEN rtrim(j, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(j, ','), ',') END AS arr
  FROM joined_{source} WHERE j IS NOT NULL
),
tags_{source} AS (
  SELECT {keep}, unnest(arr) AS tag, generate_subscripts(arr, 1) - 1 AS pos FROM arr_{source}
)"""


ASSIGN_REGION_SQL = "WITH" + _GEO + "\nSELECT photo_id, user_id, lon, lat, region_id, code FROM assigned"

MATCH_REGIONS_SQL = "WITH" + _GEO + "\nSELECT photo_id, lon, lat, region_id, code, distance FROM matched"

FILTER_GEOTAGGED_SQL = "WITH" + _GEO + "\nSELECT photo_id, user_id, user_tags, machine_tags, lon, lat FROM geo"

UNMATCHED_PHOTOS_SQL = (
    "WITH" + _GEO + "\nSELECT photo_id, lon, lat FROM geo WHERE rid NOT IN (SELECT rid FROM matched)"
)

EXPLODE_TAGS_SQL = (
    "WITH" + _tags_from("photos", "photo_id") + "\nSELECT photo_id, CAST(pos AS INTEGER) AS pos, tag FROM tags_photos"
)

TAG_COUNTS_SQL = (
    "WITH" + _GEO + "," + _tags_from("assigned", "code") + "\nSELECT code, tag, count(*) AS n FROM tags_assigned GROUP BY code, tag"
)

TOP_TAGS_BY_COUNTRY_SQL = (
    "WITH" + _GEO + "," + _tags_from("assigned", "code")
    + ",\ncounts AS (SELECT code, tag, count(*) AS n FROM tags_assigned GROUP BY code, tag),\n"
    "ranked AS (SELECT code, tag, n, CAST(row_number() OVER (PARTITION BY code ORDER BY n DESC, tag) AS INTEGER) AS rank FROM counts)\n"
    "SELECT code, tag, n, rank FROM ranked WHERE rank <= 5"
)

RANK_TAGS_SQL = (
    "WITH" + _GEO + "," + _tags_from("assigned", "code")
    + ",\ncounts AS (SELECT code, tag, count(*) AS n FROM tags_assigned GROUP BY code, tag)\n"
    "SELECT code, tag, n, CAST(row_number() OVER (PARTITION BY code ORDER BY n DESC, tag) AS INTEGER) AS rank FROM counts"
)

TOP_TAGS_GLOBAL_SQL = (
    "WITH" + _tags_from("photos", "photo_id")
    + ",\ncounts AS (SELECT tag, count(*) AS n FROM tags_photos GROUP BY tag)\n"
    "SELECT tag, n, CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank FROM counts "
    "ORDER BY n DESC, tag LIMIT 20"
)

USER_TOP_TAGS_SQL = (
    "WITH" + _tags_from("photos", "user_id")
    + ",\ncounts AS (SELECT user_id, tag, count(*) AS n FROM tags_photos GROUP BY user_id, tag),\n"
    "ranked AS (SELECT user_id, tag, n, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n DESC, tag) AS INTEGER) AS rank FROM counts)\n"
    "SELECT * FROM ranked WHERE rank <= 3"
)

TAG_COUNTS_BY_COUNTRY_YEAR_SQL = (
    "WITH" + _GEO + ",\ndated AS (SELECT *, TRY_CAST(substr(date_taken, 1, 4) AS INTEGER) AS year FROM assigned),\n"
    "dated_ok AS (SELECT * FROM dated WHERE year IS NOT NULL AND year <> 0),"
    + _tags_from("dated_ok", "code, year")
    + "\nSELECT code, year, tag, count(*) AS n FROM tags_dated_ok GROUP BY code, year, tag"
)

MEDIA_TYPE_BY_COUNTRY_SQL = "WITH" + _GEO + "\nSELECT code, media_marker, count(*) AS n FROM assigned GROUP BY code, media_marker"

PHOTOS_PER_COUNTRY_SQL = (
    "WITH" + _GEO + "\nSELECT code, count(*) AS rows, count(DISTINCT photo_id) AS photos FROM assigned GROUP BY code"
)

USERS_PER_COUNTRY_SQL = "WITH" + _GEO + "\nSELECT code, count(DISTINCT user_id) AS users FROM assigned GROUP BY code"

OBSERVED_REGION_EXTENTS_SQL = (
    "WITH" + _GEO + "\nSELECT code, count(*) AS rows, min(lon) AS min_lon, max(lon) AS max_lon, "
    "min(lat) AS min_lat, max(lat) AS max_lat, avg(lon) AS mean_lon, avg(lat) AS mean_lat FROM assigned GROUP BY code"
)

TAG_PHOTO_COUNTS_BY_COUNTRY_SQL = (
    "WITH" + _GEO + "," + _tags_from("assigned", "code, photo_id, user_id")
    + "\nSELECT code, tag, count(DISTINCT photo_id) AS photos, count(DISTINCT user_id) AS users "
    "FROM tags_assigned GROUP BY code, tag"
)

TAG_COOCCURRENCE_BY_COUNTRY_SQL = (
    "WITH" + _GEO + "," + _tags_from("assigned", "rid, code")
    + ",\nd AS (SELECT DISTINCT rid, code, tag FROM tags_assigned)\n"
    "SELECT a.code, a.tag AS tag_a, b.tag AS tag_b, count(*) AS n FROM d a JOIN d b "
    "ON a.rid = b.rid AND a.tag < b.tag GROUP BY a.code, a.tag, b.tag"
)

INVALID_COORDINATES_SQL = r"""
WITH p AS (
  SELECT photo_id, longitude, latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
         THEN CAST(trim(longitude) AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
         THEN CAST(trim(latitude) AS DOUBLE) END AS lat
  FROM photos
), r AS (
  SELECT photo_id, longitude, latitude,
    CASE WHEN longitude = '' OR latitude = '' THEN 'missing'
         WHEN lon IS NULL OR lat IS NULL THEN 'unparseable'
         WHEN isnan(lon) OR isnan(lat) OR isinf(lon) OR isinf(lat) THEN 'not_finite'
         WHEN lon < -180 OR lon > 180 OR lat < -90 OR lat > 90 THEN 'out_of_range' END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

REGION_BOX_AUDIT_SQL = """
SELECT region_id, code,
  (min_lon = max_lon AND min_lat = max_lat) AS point,
  (min_lon > max_lon OR min_lat > max_lat) AS inverted,
  NOT (min_lon <= centre_lon AND centre_lon <= max_lon AND min_lat <= centre_lat AND centre_lat <= max_lat) AS centre_outside
FROM regions
"""

REGION_OVERLAP_PAIRS_SQL = """
WITH ok AS (SELECT * FROM regions WHERE min_lon <= max_lon AND min_lat <= max_lat)
SELECT a.region_id AS region_a, b.region_id AS region_b, a.code AS code_a, b.code AS code_b
FROM ok a JOIN ok b ON a.region_id < b.region_id
 AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat
"""

REGION_OVERLAP_POINTS_SQL = (
    "WITH" + _GEO + ",\nper AS (SELECT rid, any_value(photo_id) AS photo_id, any_value(lon) AS lon, any_value(lat) AS lat, "
    "CAST(count(*) AS INTEGER) AS boxes, list(distance ORDER BY distance) AS ds FROM matched GROUP BY rid)\n"
    "SELECT photo_id, lon, lat, boxes, ds[1] = ds[2] AS tied FROM per WHERE boxes >= 2"
)

PHOTO_DUPLICATES_SQL = """
WITH v AS (
  SELECT photo_id, count(*) AS c FROM photos
  GROUP BY photo_id, user_id, user_nickname, date_taken, date_uploaded, capture_device, title, description,
           user_tags, machine_tags, longitude, latitude, accuracy, page_url, download_url, license_name,
           license_url, server_id, farm_id, secret, secret_original, extension_original, media_marker
)
SELECT photo_id, sum(c) AS rows, count(*) AS versions FROM v GROUP BY photo_id HAVING sum(c) > 1
"""

MACHINE_TAG_NAMESPACES_SQL = r"""
WITH d AS (
  SELECT CASE WHEN regexp_matches(machine_tags, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
              ELSE url_decode(regexp_replace(replace(machine_tags, '+', ' '), '%[C-Fc-f][0-9A-Fa-f]([^%]|$)', '%EF%BF%BD\1', 'g')) END AS m
  FROM photos
), t AS (
  SELECT unnest(CASE WHEN rtrim(m, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(m, ','), ',') END) AS tag
  FROM d WHERE m IS NOT NULL
)
SELECT CASE WHEN strpos(tag, ':') > 0 THEN split_part(tag, ':', 1) ELSE '' END AS namespace, count(*) AS n
FROM t GROUP BY 1
"""

READ_PHOTOS_SQL = r"""
WITH s AS (SELECT dump_file, line_no, string_split(regexp_replace(record, '\r$', ''), chr(9)) AS f FROM photo_dumps)
SELECT dump_file, line_no, f[1] AS photo_id, f[2] AS user_id, f[3] AS user_nickname, f[4] AS date_taken,
       f[5] AS date_uploaded, f[6] AS capture_device, f[7] AS title, f[8] AS description, f[9] AS user_tags,
       f[10] AS machine_tags, f[11] AS longitude, f[12] AS latitude, f[13] AS accuracy, f[14] AS page_url,
       f[15] AS download_url, f[16] AS license_name, f[17] AS license_url, f[18] AS server_id, f[19] AS farm_id,
       f[20] AS secret, f[21] AS secret_original, f[22] AS extension_original, f[23] AS media_marker
FROM s
"""

# The loaded photo table: valid 23-field records, latest delivery per photo id.
PHOTO_DUMP_INGEST_SQL = r"""
WITH s AS (
  SELECT dump_file, line_no, received_at, string_split(regexp_replace(record, '\r$', ''), chr(9)) AS f FROM photo_dumps
), v AS (
  SELECT * FROM s WHERE len(f) = 23
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY received_at DESC, dump_file DESC, line_no DESC) = 1
)
SELECT f[1] AS photo_id, f[2] AS user_id, f[3] AS user_nickname, f[4] AS date_taken,
       f[5] AS date_uploaded, f[6] AS capture_device, f[7] AS title, f[8] AS description, f[9] AS user_tags,
       f[10] AS machine_tags, f[11] AS longitude, f[12] AS latitude, f[13] AS accuracy, f[14] AS page_url,
       f[15] AS download_url, f[16] AS license_name, f[17] AS license_url, f[18] AS server_id, f[19] AS farm_id,
       f[20] AS secret, f[21] AS secret_original, f[22] AS extension_original, f[23] AS media_marker
FROM v
"""

TAG_TRENDS_BY_COUNTRY_SQL = (
    "WITH" + _GEO + ",\ndated AS (SELECT *, to_timestamp(TRY_CAST(date_uploaded AS BIGINT)) AS uploaded_at FROM assigned),\n"
    "dated_ok AS (SELECT *, CAST(year(uploaded_at AT TIME ZONE 'UTC') * 12 + month(uploaded_at AT TIME ZONE 'UTC') - 1 AS INTEGER) AS m "
    "FROM dated WHERE uploaded_at IS NOT NULL),"
    + _tags_from("dated_ok", "code, m")
    + ",\nmonthly AS (SELECT code, m, tag, count(*) AS n FROM tags_dated_ok GROUP BY code, m, tag),\n"
    "top_monthly AS (SELECT * FROM monthly QUALIFY row_number() OVER (PARTITION BY code, m ORDER BY n DESC, tag) <= 5)\n"
    "SELECT l.code, printf('%04d-%02d', l.m // 12, l.m % 12 + 1) AS month, l.tag, l.n, coalesce(p.n, 0) AS previous_n, "
    "l.n - coalesce(p.n, 0) AS change FROM top_monthly l LEFT JOIN monthly p ON p.code = l.code AND p.tag = l.tag AND p.m = l.m - 1"
)

TOP_TAGS_BY_COUNTRY_WEEK_SQL = (
    "WITH" + _GEO + ",\ndated AS (SELECT *, to_timestamp(TRY_CAST(date_uploaded AS BIGINT)) AS uploaded_at FROM assigned),\n"
    "dated_ok AS (SELECT *, strftime(date_trunc('week', uploaded_at AT TIME ZONE 'UTC'), '%Y-%m-%d') AS week "
    "FROM dated WHERE uploaded_at IS NOT NULL),"
    + _tags_from("dated_ok", "code, week")
    + ",\nweekly AS (SELECT code, week, tag, count(*) AS n FROM tags_dated_ok GROUP BY code, week, tag)\n"
    "SELECT code, week, tag, n, CAST(row_number() OVER (PARTITION BY code, week ORDER BY n DESC, tag) AS INTEGER) AS rank "
    "FROM weekly QUALIFY rank <= 5"
)

DISTINCTIVE_TAGS_BY_COUNTRY_SQL = "WITH" + _GEO + "," + _tags_from("assigned", "code") + """,
counts AS (SELECT code, tag, count(*) AS n FROM tags_assigned GROUP BY code, tag),
spread AS (SELECT tag, count(*) AS r FROM counts GROUP BY tag),
scored AS (
  SELECT code, tag, n, n * ln((SELECT count(DISTINCT code) FROM counts) / r) AS score
  FROM counts JOIN spread USING (tag) WHERE r < (SELECT count(DISTINCT code) FROM counts)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY code ORDER BY round(score, 6) DESC, tag) AS INTEGER) AS rank FROM scored
)
SELECT code, tag, n, score, rank FROM ranked WHERE rank <= 5"""

# Rows with an existing time taken.
_TAKEN = r"""
taken AS (
  SELECT *, TRY_CAST(left(date_taken, 19) AS TIMESTAMP) AS taken_at FROM {source}
  WHERE regexp_full_match(date_taken, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.0)?') AND TRY_CAST(left(date_taken, 19) AS TIMESTAMP) IS NOT NULL
)"""

TRAVEL_FLOWS_BY_COUNTRY_SQL = "WITH" + _GEO + "," + _TAKEN.format(source="assigned") + """,
visits AS (SELECT DISTINCT user_id, taken_at, photo_id, code FROM taken),
steps AS (SELECT user_id, code, lag(code) OVER (PARTITION BY user_id ORDER BY taken_at, photo_id, code) AS from_code FROM visits)
SELECT from_code, code AS to_code, count(*) AS moves, count(DISTINCT user_id) AS users
FROM steps WHERE from_code <> code GROUP BY from_code, code"""

PHOTO_TRIPS_SQL = "WITH" + _GEO + """,
located AS (SELECT n.*, a.code FROM numbered n LEFT JOIN assigned a USING (rid)),""" + _TAKEN.format(source="located") + """,
breaks AS (
  SELECT *, CASE WHEN taken_at <= lag(taken_at) OVER (PARTITION BY user_id ORDER BY taken_at) + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins FROM taken
),
numbered_trips AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY taken_at) AS trip FROM breaks)
SELECT user_id, min(taken_at) AS started_at, max(taken_at) AS ended_at, count(DISTINCT photo_id) AS photos,
       coalesce(list_sort(list(DISTINCT code) FILTER (code IS NOT NULL)), []) AS codes
FROM numbered_trips GROUP BY user_id, trip"""

NEAREST_PHOTOS_SQL = "WITH" + _GEO + """,
points AS (
  SELECT photo_id, min({'x': lon, 'y': lat}) AS at_ FROM geo WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY photo_id
),
pairs AS (
  SELECT a.photo_id, b.photo_id AS neighbour_id,
         sqrt((a.at_.x - b.at_.x) * (a.at_.x - b.at_.x) + (a.at_.y - b.at_.y) * (a.at_.y - b.at_.y)) AS distance
  FROM points a JOIN points b ON a.photo_id <> b.photo_id
)
SELECT photo_id, CAST(row_number() OVER (PARTITION BY photo_id ORDER BY round(distance, 9), neighbour_id) AS INTEGER) AS rank, neighbour_id, distance
FROM pairs QUALIFY rank <= 5"""
