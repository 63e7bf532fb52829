"""Find near-duplicate embeddings using binary quantization (based on Gao and Long, 2024).

Each unit vector is randomly rotated and quantized to its sign bits plus a correction factor: the
cosine between the signs and the vector. Inverting the rotation and dividing by that factor gives an
unbiased estimate of the vector. Each vector gets two codes from independent rotations, so the dot
product of one vector's first estimate and another's second is an unbiased estimate of their cosine
similarity, with an error bound derived from the factors. Only pairs whose upper confidence bound
reaches the threshold are recomputed exactly; other vectors are never shuffled for comparison.

Candidates come from LSH banding: codes share a bucket when they match on a band of sign bits. Band
width grows with the number of vectors, and the band count is chosen to keep the false negative rate
fixed. The two codes have a fixed length and are the only sign bits shuffled with each band.
Oversized buckets are split into tiles, which return link counts and a spanning forest.

Vectors near an oversized bucket's leader form a ball around their centroid and are binned into
rings by their angle to it. By the triangle inequality, two vectors are linked if their angles sum
to at most the threshold angle. These pairs are counted from ring sizes without being compared, so a
large, tight cluster takes linear time, and only the outer rings of a looser cluster are compared.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.classes import deduplicate_by_digest, assign_component_ids
from millrace.operators.graphs.reach import label_components, find_component_roots
from millrace.operators.skew import lookup_join
from millrace.scratch import materialize, measured
from millrace.sizing import hint_hash_join, row_count, get_shuffle_partitions

_BUCKET = ["dimensions", "band", "bucket"]
_TILE = [*_BUCKET, "low", "high"]
_TILE_SCHEMA = "dimensions int, band int, bucket long, low long, high long"
_MIN_CODE_BITS = 128
# Number of rings per ball; together they span the threshold angle.
_RINGS = 128


class Codebook:
    """Random rotations and LSH band layout. Rotations are deterministic per seed and dimension."""

    def __init__(self, band_bits: int, bands: int, seed: int = 0):
        self.band_bits = band_bits
        self.bands = bands
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    @staticmethod
    def code_bytes(dimensions: int) -> int:
        """Return the combined size of a vector's two codes, in bytes."""
        return 16 * math.ceil(max(_MIN_CODE_BITS, dimensions) / 64)

    def rotations(self, dimensions: int) -> np.ndarray:
        """Return independent ``[bit, dimension]`` matrices with orthonormal columns.

        The first two produce the codes. More are generated if the bands need more bits than the
        codes provide.
        """
        if dimensions not in self._rotations:
            bits = 4 * self.code_bytes(dimensions)
            shape = (
                max(2, math.ceil(self.bands * self.band_bits / bits)),
                bits,
                dimensions,
            )
            q, r = np.linalg.qr(np.random.default_rng(self._seed).normal(size=shape))
            uniform_rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
            self._rotations[dimensions] = uniform_rotations.astype(np.float32)
        return self._rotations[dimensions]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, codes first, and its correction factors."""
        scaled = _rescale_vectors(vectors)
        unit_vectors = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(
            np.float32
        )
        rotated = np.tensordot(
            unit_vectors, self.rotations(vectors.shape[1]), axes=(1, 2)
        )
        factors = np.abs(rotated[:, :2]).sum(axis=2) / math.sqrt(rotated.shape[2])
        return (
            np.packbits((rotated > 0).reshape(len(unit_vectors), -1), axis=1),
            factors,
        )

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int, dimensions: int
    ) -> np.ndarray:
        """Return unbiased estimates of the unit vectors from their first or second code."""
        rotation = self.rotations(dimensions)[code_index]
        code = np.hsplit(codes[:, : self.code_bytes(dimensions)], 2)[code_index]
        bits = np.unpackbits(code, axis=1).astype(np.float32)
        return (
            (2 * bits - 1)
            @ rotation
            / (math.sqrt(len(rotation)) * factors[:, [code_index]])
        )

    def standard_error(
        self,
        factors_a: np.ndarray,
        factors_b: np.ndarray,
        cosine: float,
        dimensions: int,
    ) -> np.ndarray:
        """Return the standard error of a pair's estimate from its cosine and correction factors."""
        dof = self.rotations(dimensions).shape[1] - 1
        var_a, var_b = (
            (1 / factors**2 - 1) / dof for factors in (factors_a, factors_b)
        )
        return np.sqrt((1 - cosine**2) * (var_a + var_b) + dimensions * var_a * var_b)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's bucket id for every band fully contained in the given sign bits."""
        bands = min(self.bands, 8 * codes.shape[1] // self.band_bits)
        bits = np.unpackbits(codes, axis=1, count=bands * self.band_bits)
        return bits.reshape(len(codes), bands, -1) @ (1 << np.arange(self.band_bits))


class SearchConfig(NamedTuple):
    """Similarity threshold and recall settings for the near-duplicate search.

    A pair exactly at the ``threshold`` shares no band with probability ``miss_chance``. By default,
    its estimate falls more than ``standard_errors`` below the true value about once in three
    million times.
    """

    threshold: float = 0.95
    miss_chance: float = 1e-5
    standard_errors: float = 5.0
    tile_rows: int = 1024
    seed: int = 0

    def codebook(self, num_vectors: int) -> Codebook:
        """Build a codebook where evenly distributed vectors fill at most half a tile per bucket."""
        band_bits = max(
            1, math.ceil(math.log2(2 * max(num_vectors, 1) / self.tile_rows))
        )
        match_prob = min((1 - math.acos(self.threshold) / math.pi) ** band_bits, 0.99)
        return Codebook(
            band_bits, math.ceil(math.log(self.miss_chance, 1 - match_prob)), self.seed
        )


def near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    The input has columns ``vec_id`` and ``embedding``. Two rows are linked if their
    double-precision cosine similarity reaches the threshold. ``n_links`` counts a row's direct
    links. Each connected component is identified by its smallest id, and that row is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other. A null
    id never identifies a component, and is kept only if its component has no other id. Extra
    columns are ignored, and empty input returns no rows. Vectors that all point in a similar
    direction cause bucket skew; mean-center them first.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low"))
    )
    rows = embeddings.select(
        F.col("vec_id").alias("id"), F.when(is_valid, digest).alias("digest"), vector
    )
    contents = deduplicate_by_digest(rows.filter(F.col("digest").isNotNull()))
    codebook = config.codebook(contents.count())
    codes = _build_quantized_index(contents, codebook)
    balls = _cluster_around_leaders(codes, contents, config)
    screened = _screen_candidates(
        _assign_tiles(codes, balls, config.tile_rows), codebook, config
    )
    with_signs = contents.join(codes.select("node", "signs"), "node")
    verified = _recompute(screened, with_signs, codebook, config.threshold)
    links = materialize(
        verified if balls is None else verified.union(_find_links_within_balls(balls))
    )

    roots = find_component_roots(
        links.select(F.col("node").alias("u"), F.col("parent").alias("v"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    components_by_digest = measured(
        assign_component_ids(contents.drop("embedding"), roots)
        .join(link_counts, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        rows.drop("embedding"), components_by_digest, ["digest"], "left"
    ).select(
        F.col("id").alias("vec_id"),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _build_quantized_index(contents: DataFrame, codebook: Codebook) -> DataFrame:
    """Materialize an index of each node's ``signs``, ``code``, ``factors`` and ``buckets``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in pc.unique(batch["dimensions"]):
                group = batch.filter(pc.equal(batch["dimensions"], dimensions))
                signs, factors = codebook.encode(_lists_to_matrix(group["embedding"]))
                code = signs[:, : codebook.code_bytes(dimensions.as_py())]
                buckets = codebook.buckets(signs)
                columns = [
                    *map(_matrix_to_binaries, (signs, code)),
                    *map(_matrix_to_lists, (factors, buckets)),
                ]
                names = ["node", "dimensions", "signs", "code", "factors", "buckets"]
                yield pa.record_batch(
                    [group["node"], group["dimensions"], *columns], names
                )

    vectors = contents.select(
        "node", F.size("embedding").alias("dimensions"), "embedding"
    )
    schema = (
        "node long, dimensions int, signs binary, code binary, factors array<float>, "
        "buckets array<long>"
    )
    return materialize(vectors.mapInArrow(encode_batches, schema))


def _entries(codes: DataFrame) -> DataFrame:
    entries = codes.select("*", F.posexplode("buckets").alias("band", "bucket"))
    return entries.drop("buckets", "signs")


def _cluster_around_leaders(
    codes: DataFrame, contents: DataFrame, config: SearchConfig
) -> DataFrame | None:
    """Return ``ball`` and ``ring`` for nodes near a leader; ``None`` if no bucket is oversized."""
    leaders = measured(
        _entries(codes)
        .groupBy(_BUCKET)
        .agg(F.min("node").alias("ball"), F.count("*").alias("rows"))
        .filter(F.col("rows") > config.tile_rows)
    )
    if not row_count(leaders):
        return None

    def dot(a: str, b: str) -> Column:
        terms = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    def norm(name: str) -> Column:
        return F.sqrt(dot(name, name)).alias(f"{name}_norm")

    # Vectors whose squared norm could overflow or underflow are compared in tiles instead.
    vectors = contents.select("node", "copies", "embedding", norm("embedding"))
    vectors = vectors.filter(F.col("embedding_norm").between(1e-50, 1e50))
    cosine = F.try_divide(
        dot("embedding", "centre"), F.expr("embedding_norm * centre_norm")
    )
    leader_vectors = vectors.drop("copies").toDF("ball", "centre", "centre_norm")
    leader_vectors = measured(leader_vectors.join(leaders, "ball", "left_semi"))
    candidates = (
        lookup_join(_entries(codes), leaders, _BUCKET).select("node", "ball").distinct()
    )
    members = materialize(
        lookup_join(candidates.join(vectors, "node"), leader_vectors, ["ball"])
        .filter(cosine >= config.threshold)
        .groupBy(vectors.columns)
        .agg(F.min("ball").alias("ball"))
    )
    centroids = measured(
        members.select(
            "ball", "embedding_norm", F.posexplode("embedding").alias("axis", "x")
        )
        .groupBy("ball", "axis")
        .agg(F.sum(F.expr("x / embedding_norm")).alias("x"))
        .groupBy("ball")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("centre"))
        .select("*", norm("centre"))
    )
    # Add a margin to cover floating-point error in the angle.
    angle = F.acos(F.least(F.coalesce(cosine, F.lit(0.0)), F.lit(1.0))) + 1e-6
    ring = F.ceil(
        F.try_divide(angle * _RINGS, F.lit(math.acos(config.threshold)))
    ).alias("ring")
    with_rings = lookup_join(members, centroids, ["ball"]).select(
        "node", "copies", "ball", ring
    )
    return measured(with_rings.filter(F.col("ring") < _RINGS))


def _cumulative_sum_by_ring(value_col: str) -> Column:
    """Aggregate one row per ring into cumulative sums of ``value_col``, indexed by ring."""
    rings = F.collect_list(F.struct("ring", value_col))

    def sum_up_to(max_ring: Column) -> Column:
        values = F.filter(rings, lambda entry: entry["ring"] <= max_ring)[value_col]
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    return F.transform(F.sequence(F.lit(0), F.lit(_RINGS)), sum_up_to).alias("up_to")


def _find_links_within_balls(balls: DataFrame) -> DataFrame:
    """Count each node's guaranteed links. If it has any, one is to its ball's innermost node."""
    totals = measured(
        balls.groupBy("ball", "ring")
        .agg(F.sum("copies").alias("rows"), F.min("node").alias("node"))
        .groupBy("ball")
        .agg(
            _cumulative_sum_by_ring("rows"), F.min_by("node", "ring").alias("innermost")
        )
    )
    links = F.expr(
        f"up_to[{_RINGS} - ring] - if(2 * ring <= {_RINGS}, copies, 0)"
    ).alias("links")
    link_counts = lookup_join(balls, totals, ["ball"]).select(
        "node", links, "innermost"
    )
    return link_counts.filter("links > 0")


def _assign_tiles(
    codes: DataFrame, balls: DataFrame | None, tile_rows: int
) -> DataFrame:
    """Split each bucket into parts and replicate each code to the tiles that involve its part.

    A tile is a pair of parts. The bucket's largest (major) ball fills the last parts in ring order.
    Its members skip parts that contain only nodes they are guaranteed to be linked to.
    """
    columns = [*_TILE, "part", "node", "ball", "ring", "code", "factors"]
    no_ball_defaults = {"ball": -1, "ring": _RINGS}
    if balls is None:
        single_tile_values = no_ball_defaults | dict.fromkeys(
            ["low", "high", "part"], 0
        )
        constants = {
            name: F.lit(value).cast("long")
            for name, value in single_tile_values.items()
        }
        return _entries(codes).withColumns(constants).select(columns)

    entries = _entries(codes.join(hint_hash_join(balls), "node", "left"))
    ball_size = F.when(F.isnotnull("ball"), F.col("rows"))
    cumsum = _cumulative_sum_by_ring("count")
    oversized_buckets = measured(
        entries.groupBy(*_BUCKET, "ball", "ring")
        .count()
        .groupBy(*_BUCKET, "ball")
        .agg(
            F.sum("count").alias("rows"),
            F.when(F.isnotnull("ball"), cumsum).alias("up_to"),
        )
        .groupBy(_BUCKET)
        .agg(
            F.sum("rows").alias("rows"),
            F.zeroifnull(F.max(ball_size)).alias("major_rows"),
            F.max_by(F.struct("ball", "up_to"), ball_size).alias("major"),
        )
        .filter(F.col("rows") > tile_rows)
    )

    def part_range(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())

    is_major = F.col("ball") == F.col("major.ball")
    node_hash = F.xxhash64("node")
    ring = F.col("ring")
    ring_offsets = F.col("major.up_to")
    major_rows = F.col("major_rows")
    minor_parts = F.ceil((F.col("rows") - major_rows) / tile_rows)
    total_parts = minor_parts + F.ceil(major_rows / tile_rows)
    offset = ring_offsets[ring - 1] + F.pmod(
        node_hash, ring_offsets[ring] - ring_offsets[ring - 1]
    )
    num_guaranteed = ring_offsets[_RINGS - ring]
    start_part = F.when(
        num_guaranteed < major_rows, minor_parts + F.floor(num_guaranteed / tile_rows)
    )
    major_part = F.when(is_major, minor_parts + F.floor(offset / tile_rows))
    major_range = part_range(
        F.when(is_major, start_part).otherwise(minor_parts), total_parts
    )
    return (
        lookup_join(entries, oversized_buckets, _BUCKET, "left")
        .fillna(no_ball_defaults | {"rows": 1, "major_rows": 0})
        .withColumn("part", major_part.otherwise(F.pmod(node_hash, minor_parts)))
        .withColumn(
            "other", F.explode(F.concat(part_range(F.lit(0), minor_parts), major_range))
        )
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select(columns)
    )


def _screen_candidates(
    tiles: DataFrame, codebook: Codebook, config: SearchConfig
) -> DataFrame:
    """Return each tile's rows that are in a candidate pair, with a ``partners`` bitmap."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        src, dst = _find_candidate_pairs(tile, codebook, config)
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[src] = is_candidate[dst] = True
        positions = np.cumsum(is_candidate) - 1
        adjacency = np.zeros((positions[-1] + 1, positions[-1] + 1), bool)
        adjacency[positions[src], positions[dst]] = True
        candidates = tile.select([*_TILE, "node"]).filter(is_candidate)
        return candidates.append_column(
            "partners", _matrix_to_binaries(np.packbits(adjacency, axis=1))
        )

    return _group_by_tile(tiles).applyInArrow(
        screen_tile, f"{_TILE_SCHEMA}, node long, partners binary"
    )


def _find_candidate_pairs(
    tile: pa.Table, codebook: Codebook, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper confidence bound reaches the threshold.

    Pairs already covered by a ball or an earlier band are excluded.
    """
    dimensions, band, _, low, high = (tile[name][0].as_py() for name in _TILE)
    codes = _binaries_to_matrix(tile["code"])
    factors = _lists_to_matrix(tile["factors"])
    part = tile["part"].to_numpy()
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    estimates = (
        codebook.decode(codes[left], factors[left], 0, dimensions)
        @ codebook.decode(codes[right], factors[right], 1, dimensions).T
    )

    def compute_cutoff(factors_a: np.ndarray, factors_b: np.ndarray) -> np.ndarray:
        error = codebook.standard_error(
            factors_a, factors_b, config.threshold, dimensions
        )
        return config.threshold - config.standard_errors * error

    row_idx, col_idx = np.nonzero(estimates >= compute_cutoff(*factors.min(axis=0)))
    src, dst = left[row_idx], right[col_idx]
    meets_cutoff = estimates[row_idx, col_idx] >= compute_cutoff(
        factors[src, 0], factors[dst, 1]
    )
    ball = tile["ball"].to_numpy()
    ring = tile["ring"].to_numpy()
    is_guaranteed = (ball[src] == ball[dst]) & (ring[src] + ring[dst] <= _RINGS)
    is_candidate = meets_cutoff & ~is_guaranteed & ((src < dst) | (low != high))
    return _drop_earlier_band_pairs(
        src[is_candidate], dst[is_candidate], codebook.buckets(codes)[:, :band]
    )


def _drop_earlier_band_pairs(
    src: np.ndarray, dst: np.ndarray, earlier_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for buckets in earlier_buckets.T:
        buckets_differ = buckets[src] != buckets[dst]
        src = src[buckets_differ]
        dst = dst[buckets_differ]
    return src, dst


def _recompute(
    screened: DataFrame, contents: DataFrame, codebook: Codebook, threshold: float
) -> DataFrame:
    """Verify candidate pairs using exact cosine similarity.

    For each tile and ``node``, return its ``links`` count and, as ``parent``, the smallest node in
    its connected component within the tile.
    """

    def recompute_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        adjacency = np.unpackbits(
            _binaries_to_matrix(tile["partners"]), axis=1, count=len(tile)
        )
        # Screening only deduplicated pairs across the bands contained in the two codes.
        earlier_buckets = codebook.buckets(_binaries_to_matrix(tile["signs"]))[
            :, : tile["band"][0].as_py()
        ]
        src, dst = _drop_earlier_band_pairs(*np.nonzero(adjacency), earlier_buckets)
        vectors = _rescale_vectors(_lists_to_matrix(tile["embedding"]))
        copies = tile["copies"].to_numpy()
        dot_products = vectors @ vectors.T
        norms = np.sqrt(dot_products.diagonal())
        is_link = dot_products[src, dst] / (norms[src] * norms[dst]) >= threshold
        src, dst = src[is_link], dst[is_link]
        links = np.zeros(len(tile), np.int64)
        np.add.at(links, src, copies[dst])
        np.add.at(links, dst, copies[src])
        parents = tile["node"].take(label_components(src, dst, len(tile)))
        return pa.table(
            {"node": tile["node"], "links": links, "parent": parents}
        ).filter(links > 0)

    with_vectors = screened.join(
        contents.select("node", "copies", "embedding", "signs"), "node"
    )
    schema = "node long, links long, parent long"
    return _group_by_tile(with_vectors).applyInArrow(recompute_tile, schema)


def _group_by_tile(rows: DataFrame) -> GroupedData:
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *_TILE).groupBy(
        *_TILE
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale by a power of two, which is exact, so squaring can't overflow."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _binaries_to_matrix(binaries: pa.ChunkedArray) -> np.ndarray:
    return arrays.flat_bytes(binaries.combine_chunks())[0].reshape(len(binaries), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _matrix_to_binaries(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return arrays.as_binaries(matrix.ravel(), offsets).cast(pa.binary())
