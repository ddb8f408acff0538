"""Near-duplicate configurations across devices, by MinHash with banded LSH.

Each device's latest configuration becomes a set of lines. Identical sets are merged
first (one representative per distinct set), so a fleet built from one template costs
one signature, not one per device. Signatures are ``bands * rows`` minimum line hashes;
sets sharing any band are compared, and a pair's Jaccard index is computed from the whole sets.
With 12 bands of 10 rows a pair at Jaccard 0.9 is compared with probability 0.994; at 0.7, 0.29,
so most pairs that only share a template are never compared.

The number of compared pairs grows with the square of the fleet, so they are never stored: each
set travels to its bands as 64-bit line hashes, and pairs are formed, scored and dropped there. The per-device and
per-set tables are checkpointed, so the function runs jobs when called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.text import config_lines
from driftwatch.operators.views import latest_per_key, rows_of_ids


def latest_line_sets(raw: DataFrame) -> DataFrame:
    """Per device: its latest snapshot with text (by time, then id), as a set of lines."""
    keys = raw.filter(F.col("device_id").isNotNull() & F.col("raw_config").isNotNull()).select(
        "id", "device_id", "vendor", "collected_at")
    latest = latest_per_key(keys, "device_id", ["collected_at", "id"], ["id", "vendor"]).checkpoint(eager=True)
    text = rows_of_ids(raw.select("id", "raw_config"), latest.select("id")).dropDuplicates(["id"])
    return (latest.join(text, "id")
            .select("device_id", "vendor", F.array_sort(config_lines(F.col("raw_config"))).alias("lines")))


# 64-bit words of parities per line set.
PARITY_WORDS = 4


def _parity(line_hash: Column, word: int) -> Column:
    """Bit i says whether an odd number of the set's lines fall on bit i of this word.

    A line changes one bit of one word, so two sets differ in at least as many lines as bits.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(line_hash, 8).bitwiseAND(F.lit(63)).cast("int"))
    return F.bit_xor(F.when(F.pmod(line_hash, F.lit(PARITY_WORDS)) == word, bit).otherwise(F.lit(0).cast("long")))


def similar_pairs(raw: DataFrame, threshold: float = 0.9, bands: int = 12, rows: int = 10) -> DataFrame:
    """Same-vendor device pairs (device_a < device_b) whose latest line sets have Jaccard >= threshold."""
    # Both are read several times below; each is materialised once (one row per device,
    # one per distinct line set), so the config text is scanned and split once.
    sets = (latest_line_sets(raw).filter(F.size("lines") > 0).withColumn("set_key", F.xxhash64("lines"))
            .checkpoint(eager=True))
    reps = sets.dropDuplicates(["vendor", "set_key"]).select("vendor", "set_key", "lines").checkpoint(eager=True)
    n = bands * rows
    # Signatures as one hash aggregate over (set, line) rows: n seeded minimums per set, and its parities.
    signature = (reps.select("vendor", "set_key", F.explode("lines").alias("line"))
                 .groupBy("vendor", "set_key")
                 .agg(*[F.min(F.xxhash64("line", F.lit(i))).alias(f"_h{i}") for i in range(n)],
                      *[_parity(F.xxhash64("line"), w).alias(f"p{w}") for w in range(PARITY_WORDS)]))
    band_keys = F.array(*[F.xxhash64(*[F.col(f"_h{b * rows + j}") for j in range(rows)]) for b in range(bands)])
    hashes = F.transform("lines", lambda line: F.xxhash64(line)).alias("lines")
    parities = [f"p{w}" for w in range(PARITY_WORDS)]
    keyed = (signature.select("vendor", "set_key", band_keys.alias("buckets"), *parities)
             .join(reps.select("vendor", "set_key", F.size("lines").alias("n"), hashes), ["vendor", "set_key"]))
    banded = keyed.select("*", F.posexplode("buckets").alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")

    total = F.col("a.n") + F.col("b.n")
    shared = F.size(F.array_intersect("a.lines", "b.lines"))
    # The threshold as a number of lines: the least that both sets have, and the most that only one has. The small
    # number is for rounding. The condition names `shared` once, or Spark would compute it ahead for every pair.
    least_shared = F.ceil(total * F.lit(threshold / (1 + threshold)) - F.lit(1e-9))
    most_apart = total - 2 * least_shared
    # Sets differ in at least as many lines as their sizes and their parities do: most pairs end there.
    apart = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in parities), F.lit(0))
    # A pair that shares several bands is kept in the first of them.
    first_band = F.coalesce(*[F.when(F.col("a.buckets")[i] == F.col("b.buckets")[i], i) for i in range(bands)])
    same_bucket = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("vendor", "band", "bucket")]
    near = ((F.col("a.set_key") < F.col("b.set_key")) & (F.abs(F.col("a.n") - F.col("b.n")) <= most_apart)
            & (apart <= most_apart) & (shared >= least_shared) & (first_band == F.col("a.band")))
    scored = (a.join(b, same_bucket).filter(near)
              .select("a.vendor", F.col("a.set_key").alias("key_a"), F.col("b.set_key").alias("key_b"),
                      (shared / (total - shared)).alias("jaccard")))
    # Distinct sets expand back to devices; devices sharing one set are pairs at 1.0.
    members = sets.select("vendor", "set_key", "device_id")
    ma = members.select("vendor", F.col("set_key").alias("key_a"), F.col("device_id").alias("da"))
    mb = members.select("vendor", F.col("set_key").alias("key_b"), F.col("device_id").alias("db"))
    across = (scored.join(ma, ["vendor", "key_a"]).join(mb, ["vendor", "key_b"])
              .select(F.least("da", "db").alias("device_a"), F.greatest("da", "db").alias("device_b"),
                      "vendor", "jaccard"))
    same_a = members.select("vendor", "set_key", F.col("device_id").alias("device_a"))
    same_b = members.select("vendor", "set_key", F.col("device_id").alias("device_b"))
    within = (same_a.join(same_b, ["vendor", "set_key"]).filter(F.col("device_a") < F.col("device_b"))
              .select("device_a", "device_b", "vendor", F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)
