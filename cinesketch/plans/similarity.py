"""Set-similarity jobs over users' rated titles: MinHash, LSH and exact Jaccard.

Signatures use the default family: p = 2**31 - 1, 50 hashes, seed 42. Jobs that use the
signatures more than once write them to a table first and read that back, so the
aggregate over all ratings runs once per job.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.functions.hashing import (
    DEFAULT_NUM_HASHES,
    seeded_draw,
    DEFAULT_SEED,
    HashFamily,
    indexed_family,
    mersenne_family,
    small_prime_family,
    wide_coefficient_family,
)
from cinesketch.operators import lsh_reports, minhash, profiles, similarity
from cinesketch.operators import aggregates as agg
from cinesketch.operators.components import connected_components
from cinesketch.sources import storage, tables

THRESHOLDS = (0.2, 0.4, 0.6, 0.8)
NUM_BANDS = 5


def family_values_sql(family: HashFamily) -> str:
    """VALUES list (pos, a, b) of a family's coefficients for SQL oracles."""
    return ", ".join(f"({i}, {a}, {b})" for i, (a, b) in enumerate(zip(family.a, family.b)))


def _signature_sql(family: HashFamily) -> str:
    return f"""
SELECT user_id, list(v ORDER BY pos) AS signature FROM (
  SELECT r.user_id, c.pos,
         CAST(MIN(((r.movie_id % {family.p})::HUGEINT * c.a + c.b) % {family.p}) AS BIGINT) AS v
  FROM (SELECT DISTINCT user_id, movie_id FROM ratings) r,
       (VALUES {family_values_sql(family)}) c(pos, a, b)
  GROUP BY r.user_id, c.pos
) GROUP BY user_id
"""


MINHASH_SIGNATURES_SQL = _signature_sql(mersenne_family())

LSH_BANDS_SQL = f"""
SELECT s.user_id, CAST(j AS INTEGER) AS band, list_slice(s.signature, j * 10 + 1, j * 10 + 10) AS band_key
FROM ({MINHASH_SIGNATURES_SQL}) s, range(5) t(j)
"""

LSH_CANDIDATES_SQL = f"""
WITH b AS ({LSH_BANDS_SQL})
SELECT DISTINCT x.user_id, y.user_id AS candidate_id
FROM b x JOIN b y ON x.band = y.band AND x.band_key = y.band_key AND x.user_id <> y.user_id
"""

LSH_BUCKETS_SQL = f"""
SELECT band, band_key, COUNT(*) AS bucket_size, list(user_id ORDER BY user_id) AS members
FROM ({LSH_BANDS_SQL}) GROUP BY band, band_key
"""

PAIRWISE_SIGNATURE_SIMILARITY_SQL = f"""
WITH cells AS (
  SELECT user_id, pos, v FROM (
    SELECT user_id, generate_subscripts(signature, 1) AS pos, unnest(signature) AS v FROM ({MINHASH_SIGNATURES_SQL})
  )
)
SELECT a.user_id AS user_a, b.user_id AS user_b, COUNT(*) / 50.0 AS similarity
FROM cells a JOIN cells b ON a.pos = b.pos AND a.v = b.v AND a.user_id < b.user_id
GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = f"""
WITH p AS ({PAIRWISE_SIGNATURE_SIMILARITY_SQL})
SELECT t.threshold, (SELECT COUNT(*) FROM p WHERE round(p.similarity * 50) >= round(t.threshold * 50)) AS pairs
FROM (VALUES (0.2::DOUBLE), (0.4::DOUBLE), (0.6::DOUBLE), (0.8::DOUBLE)) t(threshold)
"""

EXACT_JACCARD_SWEEP_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings),
sz AS (SELECT user_id, COUNT(*) AS n FROM s GROUP BY user_id),
inter AS (
  SELECT a.user_id AS ua, b.user_id AS ub, COUNT(*) AS i
  FROM s a JOIN s b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY 1, 2
),
j AS (SELECT i, x.n + y.n - i AS u FROM inter JOIN sz x ON x.user_id = ua JOIN sz y ON y.user_id = ub)
SELECT t.threshold, (SELECT COUNT(*) FROM j WHERE j.i * 10 >= j.u * t.k) AS pairs
FROM (VALUES (0.2::DOUBLE, 2), (0.4::DOUBLE, 4), (0.6::DOUBLE, 6), (0.8::DOUBLE, 8)) t(threshold, k)
"""

SIGNATURE_CELLS_SQL = f"""
WITH s AS ({MINHASH_SIGNATURES_SQL} ORDER BY user_id LIMIT 10)
SELECT user_id, CAST(p - 1 AS INTEGER) AS position, signature[p] AS value FROM s, range(1, 11) t(p)
"""

USER_COHORT_SETS_SQL = """
SELECT user_id, list(DISTINCT movie_id ORDER BY movie_id) AS movie_ids FROM ratings
WHERE user_id IN (SELECT DISTINCT user_id FROM ratings ORDER BY user_id LIMIT 500)
GROUP BY user_id
"""


def _signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.minhash_signatures(tables.ratings(spark, data_dir), mersenne_family())


def _saved_signatures(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    path = f"{storage.job_dir(spark, job, data_dir)}/signatures"
    return storage.write_and_reload(_signatures(spark, data_dir), path)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-value MinHash signature per user over the distinct rated movie ids."""
    return _signatures(spark, data_dir)


def minhash_signatures_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-value signature per user over dense title indices (modulus: first prime above m)."""
    return minhash.indexed_signatures(tables.ratings(spark, data_dir), tables.movies(spark, data_dir), 100, DEFAULT_SEED)


def dense_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.dense_item_index(tables.movies(spark, data_dir))


def characteristic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    index = minhash.dense_item_index(tables.movies(spark, data_dir))
    return minhash.characteristic_matrix(tables.ratings(spark, data_dir), index)


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.lsh_bands(_signatures(spark, data_dir), NUM_BANDS, signature_length=DEFAULT_NUM_HASHES)


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.lsh_buckets(lsh_bands(spark, data_dir))


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.lsh_candidates(lsh_bands(spark, data_dir))


def _unordered_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("user_id") < F.col("candidate_id")).select(
        F.col("user_id").alias("user_a"), F.col("candidate_id").alias("user_b")
    )


def candidate_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unordered LSH candidate pair with exact Jaccard and both signature-based measures."""
    signatures = _saved_signatures(spark, data_dir, "candidate_pair_jaccard")
    cand = _unordered_candidates(
        minhash.lsh_candidates(minhash.lsh_bands(signatures, NUM_BANDS, signature_length=DEFAULT_NUM_HASHES))
    )
    sets = similarity.element_sets(tables.ratings(spark, data_dir), "user_id", "movie_id")
    sa = sets.select(F.col("user_id").alias("user_a"), F.col("elements").alias("ea"))
    sb = sets.select(F.col("user_id").alias("user_b"), F.col("elements").alias("eb"))
    ga = signatures.select(F.col("user_id").alias("user_a"), F.col("signature").alias("ga"))
    gb = signatures.select(F.col("user_id").alias("user_b"), F.col("signature").alias("gb"))
    joined = cand.join(sa, "user_a").join(sb, "user_b").join(ga, "user_a").join(gb, "user_b")
    return joined.select(
        "user_a", "user_b",
        similarity.set_jaccard(F.col("ea"), F.col("eb")).alias("jaccard"),
        similarity.agreement_estimate(F.col("ga"), F.col("gb")).alias("estimate"),
        similarity.set_jaccard(F.col("ga"), F.col("gb")).alias("signature_set_jaccard"),
    )


def signature_set_similar_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """All user pairs whose signature value sets have Jaccard >= threshold (whole population)."""
    values = _signatures(spark, data_dir).select("user_id", F.explode("signature").alias("value"))
    pairs = similarity.all_similar_pairs(values, threshold, "user_id", "value")
    return pairs.select(F.col("id_a").alias("user_a"), F.col("id_b").alias("user_b"), F.col("jaccard").alias("similarity"))


def _agreements(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return similarity.signature_agreements(_saved_signatures(spark, data_dir, job))


def pairwise_signature_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash estimate for every user pair agreeing in at least one position."""
    agree = _agreements(spark, data_dir, "pairwise_signature_similarity")
    return agree.select("user_a", "user_b", (F.col("agree") / F.lit(DEFAULT_NUM_HASHES)).alias("similarity"))


def similarity_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histogram of the MinHash estimate over all user pairs, zero pairs included."""
    counts = similarity.agreement_counts(_signatures(spark, data_dir), DEFAULT_NUM_HASHES)
    saved = storage.write_and_reload(counts, f"{storage.job_dir(spark, 'similarity_histogram', data_dir)}/counts")
    return similarity.agreement_histogram(saved, DEFAULT_NUM_HASHES, bins)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose MinHash estimate reaches 0.2, 0.4, 0.6 and 0.8."""
    counts = similarity.agreement_counts(_signatures(spark, data_dir), DEFAULT_NUM_HASHES)
    return similarity.agreement_thresholds(counts, DEFAULT_NUM_HASHES, THRESHOLDS)


def exact_jaccard_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose exact Jaccard of rated-title sets reaches 0.2, 0.4, 0.6 and 0.8."""
    return similarity.jaccard_counts(tables.ratings(spark, data_dir), THRESHOLDS)


def signature_cells(spark: SparkSession, data_dir: str, users: int = 10, positions: int = 10) -> DataFrame:
    """First positions of the signatures of the smallest user ids, as (user_id, position, value)."""
    first = _signatures(spark, data_dir).orderBy("user_id").limit(users)
    return first.select("user_id", F.posexplode(F.slice("signature", 1, positions)).alias("position", "value")).select(
        "user_id", F.col("position").cast("int"), "value"
    )


def user_cohort_sets(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The n smallest user ids with their ascending distinct rated movie ids."""
    ratings = tables.ratings(spark, data_dir)
    cohort = ratings.select("user_id").distinct().orderBy("user_id").limit(n)
    return agg.user_item_sets(ratings.join(cohort, "user_id", "left_semi"))


BAND_COUNTS = (5, 10, 20, 25, 50)


def banding_probability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected vs observed LSH candidate rate per Jaccard level for 5, 10, 20, 25, 50 bands.

    Signatures have 100 values (default family). Levels are 0.1 wide from 0 up and cover every
    pair of users.
    """
    ratings = tables.ratings(spark, data_dir)
    signatures = minhash.minhash_signatures(ratings, mersenne_family(100, DEFAULT_SEED))
    return lsh_reports.banding_report(ratings, signatures, BAND_COUNTS, 100)


def hash_family_report(spark: SparkSession, data_dir: str, num_hashes: int = 50) -> DataFrame:
    """Estimate error, precision and recall of four hash families at thresholds 0.2..0.8.

    Families: small prime 100003 over raw ids, 10**9 + 7 with wide coefficients, 2**31 - 1
    (the default), and dense title indices modulo the first prime above the catalogue size.
    All four are measured on the same sets: each user's titles that the catalogue knows.
    """
    movies = tables.movies(spark, data_dir)
    rated = tables.ratings(spark, data_dir).select("user_id", "movie_id").distinct()
    known = storage.write_and_reload(
        rated.join(minhash.dense_item_index(movies), "movie_id"), f"{storage.job_dir(spark, 'hash_family_report', data_dir)}/sets"
    )
    families = [
        ("small_prime", small_prime_family(num_hashes), "movie_id"),
        ("wide_coefficients", wide_coefficient_family(num_hashes), "movie_id"),
        ("mersenne_31", mersenne_family(num_hashes), "movie_id"),
        ("dense_index", indexed_family(movies.count(), num_hashes), "item_idx"),
    ]
    signatures = {name: minhash.minhash_signatures(known, family, "user_id", element) for name, family, element in families}
    return lsh_reports.family_report(known, signatures, THRESHOLDS)


DENSE_ITEM_INDEX_SQL = """
SELECT movie_id, ROW_NUMBER() OVER (ORDER BY movie_id) - 1 AS item_idx FROM movies
"""

CHARACTERISTIC_MATRIX_SQL = f"""
SELECT DISTINCT i.item_idx, r.user_id FROM ratings r JOIN ({DENSE_ITEM_INDEX_SQL}) i ON r.movie_id = i.movie_id
"""


def _indexed_signature_sql(num_hashes: int = 100, seed: int = DEFAULT_SEED) -> str:
    draws = ", ".join(
        f"({i}, {seeded_draw(seed, 'a', i)}::HUGEINT, {seeded_draw(seed, 'b', i)}::HUGEINT)" for i in range(num_hashes)
    )
    return f"""
WITH m AS (SELECT COUNT(*) AS m FROM movies),
p AS (
  SELECT MIN(n) AS p FROM m, range(m.m + 1, 2 * m.m + 3) t(n)
  WHERE NOT EXISTS (SELECT 1 FROM range(2, CAST(floor(sqrt(n)) AS BIGINT) + 1) d(k) WHERE n % k = 0)
),
c AS (SELECT pos, 1 + ga % (m.m - 1) AS a, gb % m.m AS b FROM (VALUES {draws}) v(pos, ga, gb), m),
x AS ({CHARACTERISTIC_MATRIX_SQL})
SELECT user_id, list(v ORDER BY pos) AS signature FROM (
  SELECT x.user_id, c.pos, CAST(MIN((c.a * x.item_idx + c.b) % p.p) AS BIGINT) AS v
  FROM x, c, p GROUP BY x.user_id, c.pos
) GROUP BY user_id
"""


MINHASH_SIGNATURES_INDEXED_SQL = _indexed_signature_sql()

CANDIDATE_PAIR_JACCARD_SQL = f"""
WITH c AS ({LSH_CANDIDATES_SQL}), s AS ({MINHASH_SIGNATURES_SQL}),
sets AS (SELECT user_id, list(DISTINCT movie_id) AS m FROM ratings GROUP BY user_id)
SELECT c.user_id AS user_a, c.candidate_id AS user_b,
       len(list_intersect(x.m, y.m)) / len(list_distinct(list_concat(x.m, y.m))) AS jaccard,
       (SELECT COUNT(*) FROM range(1, 51) t(i) WHERE sa.signature[i] = sb.signature[i]) / 50.0 AS estimate,
       len(list_distinct(list_intersect(sa.signature, sb.signature)))
         / len(list_distinct(list_concat(sa.signature, sb.signature))) AS signature_set_jaccard
FROM c JOIN sets x ON x.user_id = c.user_id JOIN sets y ON y.user_id = c.candidate_id
JOIN s sa ON sa.user_id = c.user_id JOIN s sb ON sb.user_id = c.candidate_id
WHERE c.user_id < c.candidate_id
"""

SIGNATURE_SET_SIMILAR_PAIRS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, unnest(signature) AS value FROM ({MINHASH_SIGNATURES_SQL})),
n AS (SELECT user_id, COUNT(*) AS k FROM v GROUP BY user_id),
i AS (SELECT a.user_id AS ua, b.user_id AS ub, COUNT(*) AS inter
      FROM v a JOIN v b ON a.value = b.value AND a.user_id < b.user_id GROUP BY 1, 2)
SELECT ua AS user_a, ub AS user_b, inter / (x.k + y.k - inter) AS similarity
FROM i JOIN n x ON x.user_id = ua JOIN n y ON y.user_id = ub
WHERE 5 * inter >= x.k + y.k - inter
"""

SIMILARITY_HISTOGRAM_SQL = f"""
WITH p AS ({PAIRWISE_SIGNATURE_SIMILARITY_SQL}),
users AS (SELECT COUNT(DISTINCT user_id) AS n FROM ratings),
nz AS (SELECT CAST(round(similarity * 50) AS BIGINT) AS c FROM p),
zeros AS (SELECT n * (n - 1) / 2 - (SELECT COUNT(*) FROM nz) AS z FROM users),
allc AS (SELECT c, COUNT(*) AS k FROM nz GROUP BY c
         UNION ALL SELECT 0, z FROM zeros WHERE z > 0),
rng AS (SELECT MIN(c) AS lo, MAX(c) AS hi FROM allc),
binned AS (
  SELECT CASE WHEN rng.hi = rng.lo THEN 1 ELSE LEAST(30, (30 * (c - rng.lo)) // (rng.hi - rng.lo) + 1) END AS bin, k
  FROM allc, rng
)
SELECT CAST(b.bin AS INTEGER) AS bin,
       (rng.lo + (b.bin - 1) * (rng.hi - rng.lo) / 30.0) / 50 AS lo,
       (rng.lo + b.bin * (rng.hi - rng.lo) / 30.0) / 50 AS hi,
       CAST(COALESCE(SUM(k), 0) AS BIGINT) AS pairs
FROM range(1, 31) b(bin) CROSS JOIN rng LEFT JOIN binned ON binned.bin = b.bin
GROUP BY b.bin, rng.lo, rng.hi
"""


SIMILAR_USER_GROUPS_SQL = """
WITH RECURSIVE items AS (SELECT DISTINCT user_id, movie_id FROM ratings),
sizes AS (SELECT user_id, count(*) AS n FROM items GROUP BY user_id),
links AS (
  SELECT x.user_id AS a, y.user_id AS b
  FROM items x JOIN items y ON x.movie_id = y.movie_id AND x.user_id <> y.user_id
  JOIN sizes s ON s.user_id = x.user_id JOIN sizes t ON t.user_id = y.user_id
  GROUP BY x.user_id, y.user_id, s.n, t.n HAVING 5 * count(*) >= 4 * (s.n + t.n - count(*))
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS user_id, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""


def similar_user_groups(spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Groups of accounts that rated nearly the same titles, such as copied or double accounts.

    Accounts are linked when the exact Jaccard similarity of their titles reaches
    ``threshold``; a group is everyone connected by links. Accounts with the same titles are
    linked to the first of them, which alone is compared with others.
    """
    sets = similarity.element_sets(tables.ratings(spark, data_dir), "user_id", "movie_id")
    copies = storage.save_step(
        sets.groupBy(F.sort_array("elements").alias("elements")).agg(F.min("user_id").alias("user_id"), F.collect_list("user_id").alias("users")),
        "distinct-sets",
    )
    links = similarity.similar_sets(copies, threshold).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    same = copies.where(F.size("users") > 1).select(F.col("user_id").alias("a"), F.explode("users").alias("b"))
    members = connected_components(links.unionByName(same))
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component").select(F.col("id").alias("user_id"), F.col("component").alias("group_id"), "group_size")


SIMILAR_TITLES_SQL = """
WITH p AS (SELECT movie_id, tag_id, max(relevance) AS r FROM genome_scores GROUP BY ALL HAVING max(relevance) <> 0),
lengths AS (SELECT movie_id, sqrt(sum(r * r)) AS size FROM p GROUP BY movie_id),
pairs AS (
  SELECT x.movie_id, y.movie_id AS similar_id, round(sum(x.r * y.r) / (any_value(s.size) * any_value(t.size)), 9) AS similarity
  FROM p x JOIN p y ON x.tag_id = y.tag_id AND x.movie_id <> y.movie_id
  JOIN lengths s ON s.movie_id = x.movie_id JOIN lengths t ON t.movie_id = y.movie_id
  GROUP BY x.movie_id, y.movie_id
)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, similarity
FROM pairs WHERE similarity > 0 QUALIFY rank <= 10
"""


def similar_titles(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The titles most like each title in its tag genome, which also serves titles that few people rated."""
    return profiles.nearest_profiles(tables.genome_scores(spark, data_dir), top)
