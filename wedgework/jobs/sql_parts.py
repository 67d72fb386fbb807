"""Shared fragments for each job's reference SQL.

The reference SQL, in DuckDB's dialect, defines a job's expected result as directly as possible, and the
tests compare the job against it. Its constants are hardcoded so that it also checks the job's settings.
"""

from __future__ import annotations

HASH_PAIRS = """pairs(j, a, b) AS (
    VALUES (0, 3456, 789), (1, 1237, 4021), (2, 7001, 55), (3, 2718, 2818), (4, 5923, 6007))"""

IN_RANGE = "item BETWEEN 100 AND 1000000000"

_SPACE = r"[ \t\n\r\f\v]*"
_INTEGER = f"{_SPACE}([+-]?[0-9]+){_SPACE}"


def affine_hash_sql(
    x: str, modulus: int | str, a: int | str = "a", b: int | str = "b"
) -> str:
    return f"((({a} * {x}::HUGEINT + {b}) % 8191 + 8191) % 8191 % {modulus})::INT"


def vertex_color_sql(vertex: str, n_colors: int = 4) -> str:
    return affine_hash_sql(vertex, n_colors, 3456, 789)


def same_color_sql(vertices: str, n_colors: int | str = 4) -> str:
    """Build a predicate that the single-letter columns ``vertices`` share a color under hash pair ``a, b``."""
    first, *others = (affine_hash_sql(vertex, n_colors) for vertex in vertices)
    return " AND ".join(f"{first} = {other}" for other in others)


def edge_bucket_sql(u: str, v: str, n_buckets: int | str = 4) -> str:
    return f"(('0x' || md5('42:' || {u} || ':' || {v})[:8])::BIGINT % {n_buckets})::INT"


def same_bucket_sql(n_buckets: int | str = 4) -> str:
    first, *others = (edge_bucket_sql(*edge, n_buckets) for edge in ("uv", "uw", "vw"))
    return " AND ".join(f"{first} = {other}" for other in others)


def sign_hash_sql(salt: str = "'42'") -> str:
    return f"CASE WHEN md5({salt} || ':' || item)[1] <= '7' THEN 1 ELSE -1 END"


def graph_ctes(source: str = "graph_edges", group_key: str = "0") -> str:
    """Build ``edges``, ``arcs``, ``triangles`` and ``vertices`` CTEs for each graph ``g`` in an edge list."""
    return f"""edges AS (
    SELECT DISTINCT {group_key} AS g, least(src, dst) AS u, greatest(src, dst) AS v
    FROM {source} WHERE src <> dst),
arcs AS (SELECT g, u AS vertex, v AS neighbor FROM edges UNION ALL SELECT g, v, u FROM edges),
triangles AS (
    SELECT x.g, x.u, x.v, y.v AS w
    FROM edges x
    JOIN edges y ON y.g = x.g AND y.u = x.v
    JOIN edges z ON z.g = x.g AND z.u = x.u AND z.v = y.v),
vertices AS (
    SELECT g, vertex, degree, coalesce(t, 0) AS triangles,
           if(degree > 1, 2 * coalesce(t, 0) / (degree * (degree - 1)), 0) AS clustering
    FROM (SELECT g, vertex, count(*) AS degree FROM arcs GROUP BY ALL)
    LEFT JOIN (
        SELECT g, vertex, count(*) AS t
        FROM (SELECT g, unnest([u, v, w]) AS vertex FROM triangles) GROUP BY ALL
    ) USING (g, vertex))"""


GRAPH_CTES = graph_ctes()

MEDIAN_COLOR_ESTIMATE = f"""(
    SELECT median(16 * (SELECT count(*) FROM triangles WHERE {same_color_sql("uvw")})) FROM pairs)"""

PARSED_EDGE_LINES = f"""fields AS (
    SELECT *,
           try_cast(regexp_extract(line, '^{_INTEGER},{_INTEGER}$', 1) AS BIGINT) AS src,
           try_cast(regexp_extract(line, '^{_INTEGER},{_INTEGER}$', 2) AS BIGINT) AS dst,
           regexp_full_match(coalesce(line, ''), '{_SPACE}') AS is_blank
    FROM edge_lines),
parsed AS (
    SELECT *, src IS NOT NULL AND dst IS NOT NULL AS is_edge, NOT (is_edge OR is_blank) AS is_bad
    FROM fields)"""

PARSED_ITEM_LINES = f"""parsed AS (
    SELECT batch_id, try_cast(regexp_extract(line, '^{_INTEGER}$', 1) AS BIGINT) AS item
    FROM item_lines WHERE item IS NOT NULL)"""

LATER_BATCHES = """later_batches AS (
    SELECT batch_id FROM (SELECT DISTINCT batch_id FROM item_stream)
    QUALIFY row_number() OVER (ORDER BY batch_id) > count(*) OVER () // 2)"""


def histogram(
    source: str = "item_stream", where: str = "item IS NOT NULL", weight: str = "1"
) -> str:
    """Build the ``histogram`` CTE with each item's ``freq`` and ``rank``."""
    return f"""histogram AS (
    SELECT item, sum({weight})::BIGINT AS freq,
           row_number() OVER (ORDER BY sum({weight}) DESC, item)::INT AS rank
    FROM {source} WHERE {where} GROUP BY item)"""


def sketch(source: str = "histogram", group_key: str = "0") -> str:
    """Build ``sketch``, ``estimates`` and ``moments`` CTEs for each group ``g`` in an ``item, freq`` table."""
    return f"""{HASH_PAIRS},
placed AS (
    SELECT {group_key} AS g, item, freq, j AS row_id, {affine_hash_sql("item", 1024)} AS bucket, {sign_hash_sql()} AS sign
    FROM {source}, pairs),
sketch AS (SELECT g, row_id, bucket, sum(sign * freq) AS counter FROM placed GROUP BY ALL),
estimates AS (
    SELECT g, item, median(sign * counter)::DOUBLE AS est_freq
    FROM placed JOIN sketch USING (g, row_id, bucket) GROUP BY ALL),
moments AS (
    SELECT g, list_sort(list(row_sum))[3] AS f2_est
    FROM (SELECT g, sum(counter * counter) AS row_sum FROM sketch GROUP BY g, row_id) GROUP BY g)"""


F2 = "coalesce(sum(freq::HUGEINT * freq), 0)::DECIMAL(38, 0)"
F2_EST = "(SELECT coalesce(max(f2_est), 0) FROM moments)"
STREAM_LENGTH = "coalesce(sum(freq), 0)::BIGINT"


def normalized_moment_sql(moment: str, stream_length: str = "sum(freq)") -> str:
    return f"{moment}::DOUBLE / nullif({stream_length}::DOUBLE ** 2, 0)"
