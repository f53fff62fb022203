"""Even shards by histogram sort: exact byte counts below probe keys find the shard borders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import written

#: Low bits of a sort key that tell copies of one text apart; the high bits come from the text.
COPY_BITS = 24
#: Low bits of a key that a slice inside a crowded range of keys covers.
CROWDED_BITS = 10
#: Equal sub-ranges that one pass counts between the bounds of each border.
PROBES = 1024
_LOW, _HIGH = -(1 << 63), 1 << 63


def _probe_counts(keyed: DataFrame, ranges: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Bytes in each sub-range of each open key range: (range number, sub-range number) -> bytes."""
    place = F.lit(None).cast("struct<range:int,probe:long>")
    for number, (low, high) in enumerate(ranges):
        step = max((high - low) // PROBES, 1)
        # Decimals, as the difference of two 64-bit keys can take 65 bits.
        probe = F.floor((F.col("key").cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")) / F.lit(step).cast("decimal(20,0)"))
        inside = (F.col("key") >= low) & (F.col("key") <= high - 1)
        place = F.when(inside, F.struct(F.lit(number).alias("range"), probe.cast("long").alias("probe"))).otherwise(place)
    counted = keyed.groupBy(place.alias("at")).agg(F.sum("size").alias("bytes")).where("at is not null")
    return {(r["at"]["range"], r["at"]["probe"]): r["bytes"] for r in counted.collect()}


def find_borders(keyed: DataFrame, shards: int, tolerance: float = 0.01) -> list[int]:
    """Keys at which shards 1, 2, ... begin, so that all shards hold nearly the same number of bytes.

    `keyed` has `key` and `size`. Every pass counts, over all rows, the bytes between candidate keys
    around each border and goes on between the two around its target, until one of them is within
    `tolerance` of a shard, or the range is down to one key. Borders between different texts are
    preferred, so copies stay together unless there are too many. At most PROBES counts a border
    reach the driver.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    slack = total / shards * tolerance
    borders: dict[int, int] = {}
    open_ = {n: (_LOW, _HIGH, 0) for n in range(1, shards)}
    while open_:
        ranges = sorted({(low, high) for low, high, _ in open_.values()})
        counts = _probe_counts(keyed, ranges)
        for n, (low, high, below) in list(open_.items()):
            target, step = total * n / shards, max((high - low) // PROBES, 1)
            number = ranges.index((low, high))
            edges = [(low, below)]
            for probe in range((high - low + step - 1) // step):
                edges.append((min(low + (probe + 1) * step, high), edges[-1][1] + counts.get((number, probe), 0)))
            after = next((i for i, (_, bytes_) in enumerate(edges) if bytes_ >= target), len(edges) - 1)
            around = edges[max(after - 1, 0) : after + 1]
            near = min(around, key=lambda edge: abs(edge[1] - target))
            if abs(near[1] - target) <= slack or step == 1:
                borders[n] = near[0]
                del open_[n]
            else:
                open_[n] = (around[0][0], around[-1][0], around[0][1])
    return [borders[n] for n in range(1, shards)]


def _sliced(rows: DataFrame, keyed: DataFrame, slice_rows: int) -> DataFrame:
    """`rows` with `__slice`, the key at which their slice begins, so that slices are ranges of `__key`.

    Keys are hashes, so ranges of equal width hold about `slice_rows` rows each, unless there are very many
    copies of a text. Such ranges are cut into narrow ones, which part even the copies.
    """

    def begin(key: str, bits: int) -> Column:
        return F.shiftleft(F.shiftright(key, bits), bits)

    bits = max(64 - max(keyed.count() // slice_rows, 2).bit_length(), COPY_BITS)
    crowded = keyed.groupBy(begin("key", bits).alias("__range")).agg(F.count("*").alias("__crowd")).where(F.col("__crowd") > 2 * slice_rows)
    # One range for every 2 * slice_rows rows at most, so this stays small.
    ranged = rows.withColumn("__range", begin("__key", bits)).join(F.broadcast(crowded), "__range", "left")
    return ranged.withColumn("__slice", F.when(F.col("__crowd").isNull(), F.col("__range")).otherwise(begin("__key", CROWDED_BITS))).drop("__range", "__crowd")


def shard(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.01, slice_rows: int = 1_000_000) -> DataFrame:
    """`docs` with `size`, `shard` (from 0) and `slot`, the gapless place in the shard (from 0).

    Size is the text's UTF-8 bytes plus 1; a null text has none. Shards are ranges of a sort key made
    from the text's hash, then the id's, so equal texts lie side by side and a very common text can
    still fill several shards. After the borders are found, rows move once. Slots follow the key; a shard
    is numbered in slices of about `slice_rows` rows, which don't change the result. Repeated rows each
    have a slot of their own. Own columns named like new ones give way to them.
    """
    name = {c.lower() for c in ("size", "shard", "slot", "__key", "__range", "__crowd", "__slice", "__rows", "__before", "__row")}
    own = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in name))
    body, spread = F.col(f"`{text}`"), F.xxhash64(F.col(f"`{doc_id}`"))
    copies = F.lit((1 << COPY_BITS) - 1).cast("long")
    key = F.xxhash64(F.coalesce(body, F.lit(""))).bitwiseAND(F.bitwise_not(copies)).bitwiseOR(spread.bitwiseAND(copies))
    size = F.coalesce(F.octet_length(body), F.lit(0)).cast("long") + 1
    keyed = written(own.select(key.alias("key"), size.alias("size")), "shard-keys")
    borders = find_borders(keyed, shards, tolerance)

    number: Column = F.lit(0)
    for n, border in enumerate(borders, 1):
        number = F.when(F.col("__key") >= border, n).otherwise(number) if border < _HIGH else number
    placed = _sliced(own.withColumns({"size": size, "__key": key}), keyed, slice_rows).withColumn("shard", number)
    counts = _sliced(keyed.select(F.col("key").alias("__key")), keyed, slice_rows).withColumn("shard", number)
    counts = counts.groupBy("shard", "__slice").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "__slice", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy("shard", "__slice").orderBy("__key", F.col(f"`{doc_id}`")))
    slots = placed.withColumn("__row", inside).join(counts, ["shard", "__slice"])
    return slots.select(*own.columns, "size", "shard", (F.col("__before") + F.col("__row") - 1).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
