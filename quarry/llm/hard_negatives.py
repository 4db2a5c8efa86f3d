"""Hard negatives of labelled vectors, found in curve-ordered blocks that carry their value ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import written
from quarry.session import work_dir
from quarry.tables import read_table

# Vectors of a block, anchors that are sent to every task at once, and scores held at once.
BLOCK_ROWS, SEARCHED_ANCHORS, SCORES = 2048, 8192, 1 << 20
# The curve runs through the dimensions that vary most, each cut into 2 ** CURVE_BITS cells.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
BLOCK = "label long, ids array<long>, vectors binary, low array<long>, high array<long>, anchors array<int>, floors array<double>"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers from 0 to ``2 ** bits - 1``.

    Neighbours on the curve are neighbouring cells.  From the coarsest bit down, each
    dimension's half decides whether the first dimension is mirrored or swapped with it below
    that bit; the results, in Gray code, are read bit by bit across the dimensions.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ turned) >> bit) & 1
    return place


def _exact(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products of the rows, in single precision where that cannot round them."""
    size = np.sqrt((left.astype(float) ** 2).sum(axis=1).max(initial=0) * (right.astype(float) ** 2).sum(axis=1).max(initial=0))
    kind = np.float32 if size < 2**23 else np.float64
    return left.astype(kind) @ right.astype(kind).T


def curve_blocks(vectors: DataFrame, positives: int) -> DataFrame:
    """``vectors`` written as blocks of one label each, in Hilbert order, with each dimension's range.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` (array of long) and ``is_anchor``.  Each
    anchor comes with a floor: the score of its ``positives``-th best partner within its own
    block, which its best partners overall cannot fall below.  One folder (``segment``) holds
    the blocks of one task.
    """
    spread = (vectors.select(F.posexplode("vector").alias("dimension", "value")).groupBy("dimension")
              .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
              .orderBy(F.desc("deviation"), "dimension").limit(CURVE_DIMENSIONS).toPandas())
    dimensions, cells = spread.dimension.to_numpy(int), 1 << CURVE_BITS
    low, width = (spread["mean"] - 2 * spread.deviation).to_numpy(), np.maximum(4 * spread.deviation.to_numpy(), 1) / cells

    @F.pandas_udf("long")
    def curve(vectors: pd.Series) -> pd.Series:
        values = np.stack(vectors.to_numpy())[:, dimensions]
        return pd.Series(hilbert_index(np.clip((values - low) // width, 0, cells - 1), CURVE_BITS))

    def block(label: int, rows: pd.DataFrame) -> dict:
        rows = rows.sort_values("vec_id")
        values, anchors = np.stack(rows.vector.to_numpy()), np.flatnonzero(rows.is_anchor)
        floors = np.full(len(anchors), -np.inf)
        if len(rows) > positives and len(anchors):
            scores = _exact(values[anchors], values).astype(float)
            scores[np.arange(len(anchors)), anchors] = -np.inf
            floors = np.partition(scores, -positives, axis=1)[:, -positives]
        return {"label": label, "ids": rows.vec_id.to_numpy(), "vectors": values.astype(np.int64).tobytes(),
                "low": values.min(axis=0), "high": values.max(axis=0), "anchors": anchors, "floors": floors, "segment": rows.segment.iloc[0]}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            rest, full = pd.concat([rest, batch]), []
            for label, rows in rest.groupby("label"):
                last = label == rest.label.iloc[-1]
                stop = len(rows) // BLOCK_ROWS * BLOCK_ROWS if last else len(rows)
                full += [block(label, rows[i : min(i + BLOCK_ROWS, stop)]) for i in range(0, stop, BLOCK_ROWS)]
                left = rows[stop:]
            rest = left if len(rest) else rest
            if full:
                yield pd.DataFrame(full)
        if len(rest):
            yield pd.DataFrame([block(rest.label.iloc[0], rest)])

    # The id in the order cuts even a third of all rows with one label and one vector into many tasks.
    ordered = vectors.withColumn("curve", curve("vector")) if len(spread) else vectors.withColumn("curve", F.lit(0))
    order = ["label", "curve", "vec_id"]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("segment", F.spark_partition_id())
    packed = ordered.select("vec_id", "label", "vector", "is_anchor", "segment").mapInPandas(pack, f"{BLOCK}, segment int")
    path = f"{work_dir(vectors.sparkSession, 'curve_blocks')}/table"
    packed.write.partitionBy("segment").parquet(path)
    return vectors.sparkSession.read.schema(packed.schema).parquet(path)


class Search:
    """A set of anchors, each with score windows in which its best rows are wanted."""

    def __init__(self, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same_label: bool, wanted: int):
        """``low`` and ``high`` have a row per anchor and a column per window, bounds included."""
        self.ids, self.labels = anchors.vec_id.to_numpy(), anchors.label.to_numpy()
        self.vectors = np.stack(anchors.vector.to_numpy())
        self.low, self.high, self.same_label, self.wanted = low, high, same_label, wanted

    def reads(self, label: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Anchors with a window that a block may reach, given the range of each of its dimensions.

        An anchor's least and greatest possible score take, dimension by dimension, the end of
        the range that its own sign favours.
        """
        up, down = np.maximum(self.vectors, 0).astype(float), np.minimum(self.vectors, 0).astype(float)
        greatest, least = up @ high + down @ low, up @ low + down @ high
        slack = 1e-9 * (np.abs(greatest) + np.abs(least))
        met = (greatest + slack)[:, None] >= self.low, (least - slack)[:, None] <= self.high, self.low <= self.high
        return np.flatnonzero(((self.labels == label) == self.same_label) & np.logical_and.reduce(met).any(axis=1))

    def best(self, blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first rows of each window among ``blocks``: higher scores first, then smaller ids."""
        low, found = self.low.copy(), pd.DataFrame({"anchor": [], "window": [], "score": [], "id": []}, dtype=np.int64)
        for block in (row for batch in blocks for row in batch.itertuples()):
            readers = self.reads(block.label, block.low, block.high)
            values = np.frombuffer(block.vectors, np.int64).reshape(len(block.ids), -1)
            for part in np.array_split(readers, -(-len(readers) * len(values) // SCORES) or 1):
                scores = _exact(self.vectors[part], values)
                near = (scores >= low[part].min(axis=1)[:, None]) & (scores <= self.high[part].max(axis=1)[:, None])
                if self.same_label:
                    near &= self.ids[part][:, None] != block.ids
                row, column = np.nonzero(near)
                anchor, score = part[row], scores[row, column].astype(np.int64)
                fresh = [pd.DataFrame({"anchor": anchor[inside], "window": window, "score": score[inside], "id": block.ids[column[inside]]})
                         for window in range(low.shape[1])
                         for inside in [(score >= low[anchor, window]) & (score <= self.high[anchor, window])]]
                if not sum(map(len, fresh)):
                    continue
                found = pd.concat([found, *fresh]).sort_values(["anchor", "window", "score", "id"], ascending=[True, True, False, True])
                found = found[found.groupby(["anchor", "window"]).cumcount() < self.wanted]
                # Once a window is full, only rows as good as its last one matter.
                full = found.groupby(["anchor", "window"]).score.agg(["size", "min"]).query("size == @self.wanted").reset_index()
                low[full.anchor, full.window] = full["min"]
        yield found

    def run(self, blocks: DataFrame) -> DataFrame:
        """(``anchor``, ``window``, ``score``, ``id``, ``rank``) over the blocks whose ranges meet a window."""
        def reached(zones: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for zone in zones:
                met = [len(self.reads(row.label, row.low, row.high)) > 0 for row in zone.itertuples()]
                yield zone.loc[np.array(met, bool), ["segment"]].drop_duplicates()

        # At most one number per task that wrote blocks; the filter then leaves other folders unread.
        segments = [row.segment for row in blocks.select("label", "low", "high", "segment").mapInPandas(reached, "segment int").distinct().collect()]
        parts = (blocks.where(F.col("segment").isin(segments)).select("label", "ids", "vectors", "low", "high")
                 .mapInPandas(self.best, "anchor long, window int, score long, id long"))
        return parts.selectExpr("*", "row_number() over (partition by anchor, window order by score desc, id) as rank").where(
            F.col("rank") <= self.wanted)


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        most_percent: int = 100) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows of other labels in a window.

    ``vectors`` has a unique ``vec_id``, ``label``, ``vector`` (array of long; shorter ones are
    padded with zeros) and ``is_anchor``.  A score is the inner product with the anchor; the
    product of two vectors' lengths must stay below 2 ** 52, so that scores are exact.  An anchor's positives are its ``positives`` best other rows of the same label.  A
    negative scores between ``least_percent`` and ``most_percent`` of the positive.  Higher scores
    come first, then smaller ids.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any column, or in the vector, take no part.  Anchors without a positive,
    or positives without a negative, give no rows; so does an empty table.

    Anchors are searched in sets of bounded size, neighbours on the curve together, so each set
    reads only the blocks whose value ranges allow a score in one of its windows.
    """
    spark = vectors.sparkSession
    whole = vectors.select("vec_id", F.col("label").cast("long"), "vector", "is_anchor").dropna().where(
        ~F.exists("vector", lambda x: x.isNull()))
    width = whole.agg(F.greatest(F.max(F.size("vector")), F.lit(1))).first()[0]
    whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    blocks = curve_blocks(whole, positives)
    counts = blocks.groupBy("segment").agg(F.sum(F.size("anchors")).alias("anchors")).orderBy("segment").collect()
    out = f"{work_dir(spark, 'hard_negatives')}/table"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for anchors in _anchor_sets(blocks, [(row.segment, row.anchors) for row in counts]):
        if not len(anchors):
            continue
        best = Search(anchors, anchors.floor.to_numpy()[:, None], np.full((len(anchors), 1), np.inf), True, positives).run(blocks).toPandas()
        scores, ids = np.zeros((len(anchors), positives), np.int64), np.zeros((len(anchors), positives), np.int64)
        scores[best.anchor, best["rank"] - 1], ids[best.anchor, best["rank"] - 1] = best.score, best.id
        low, high = np.full(scores.shape, np.inf), np.full(scores.shape, -np.inf)
        low[best.anchor, best["rank"] - 1] = [-(-least_percent * score // 100) for score in best.score.tolist()]
        high[best.anchor, best["rank"] - 1] = [most_percent * score // 100 for score in best.score.tolist()]
        windows = pd.DataFrame({"anchor": best.anchor, "window": best["rank"] - 1, "anchor_id": anchors.vec_id.to_numpy()[best.anchor],
                                "positive_id": best.id, "positive_score": best.score})
        if len(windows):
            (Search(anchors, low, high, False, negatives).run(blocks).join(F.broadcast(spark.createDataFrame(windows)), ["anchor", "window"])
             .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.mode("append").parquet(out))
    return spark.read.schema(schema).parquet(out)


def _anchor_sets(blocks: DataFrame, counts: list[tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """The anchors in sets of about 8,192: neighbouring segments together, large ones split by hash."""
    sets, room = [[]], SEARCHED_ANCHORS
    for segment, anchors in counts:
        if anchors > room and sets[-1]:
            sets.append([])
            room = SEARCHED_ANCHORS
        sets[-1].append(segment)
        room -= anchors
    sizes = dict(counts)
    for segments in sets:
        parts = 1 + sum(map(sizes.get, segments)) // (SEARCHED_ANCHORS + 1)
        for part in range(parts):
            rows = blocks.where(F.col("segment").isin(segments) & (F.size("anchors") > 0))
            yield _anchors(rows, part, parts)


def _anchors(blocks: DataFrame, part: int, parts: int) -> pd.DataFrame:
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            values = np.frombuffer(row.vectors, np.int64).reshape(len(row.ids), -1)
            yield pd.DataFrame({"vec_id": row.ids[row.anchors], "label": row.label, "vector": list(values[row.anchors]), "floor": row.floors})

    found = blocks.select("label", "ids", "vectors", "anchors", "floors").mapInPandas(unpack, "vec_id long, label long, vector array<long>, floor double")
    return found.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas()


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector of the ``embeddings`` table.

    Components become whole numbers of 1/256.  Every seventh row counts under the next label,
    as a stand-in for labelling errors.
    """
    rows = read_table(spark, root, "embeddings").where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return mine_hard_negatives(rows.select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"), (F.col("vec_id") % 100 == 0).alias("is_anchor")))
