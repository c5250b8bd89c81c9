"""Test multi-index hashing against brute-force Hamming search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.llm.corpora import add_conflicting_columns
from tickframe.llm.hamming_search import nearest_codes, sign_code


def run_search(spark, codes, queries, **options):
    def make_codes_df(rows, id_column):
        ids, values = zip(*rows)
        columns = {
            id_column: pa.array(ids, pa.int64()),
            "code": pa.array(values, pa.binary()),
        }
        return add_conflicting_columns(make_df(spark, **columns), "distance", "segment")

    neighbors_df = nearest_codes(
        make_codes_df(codes, "vec_id"), make_codes_df(queries, "query_id"), **options
    )
    return sorted(neighbors_df.collect())


def brute_force_search(codes, queries, k):
    for query_id, query in queries:
        xor_results = (
            (int.from_bytes(query) ^ int.from_bytes(code), i) for i, code in codes
        )
        nearest = sorted((bits.bit_count(), vec_id) for bits, vec_id in xor_results)[:k]
        yield from (
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize(("n_bytes", "cell_rows"), [(8, 1 << 18), (5, 100)])
def test_search_is_exact_with_clusters_duplicates_and_ties(spark, n_bytes, cell_rows):
    rng = np.random.default_rng(n_bytes)
    bits = rng.random((1500, 8 * n_bytes)) < 0.5
    bits[500:1000] = bits[0] ^ (rng.random((500, 8 * n_bytes)) < 0.05)
    bits[1000:] = bits[100]
    codes = [(i, code.tobytes()) for i, code in enumerate(np.packbits(bits, axis=1))]
    queries = codes[::50]
    actual = run_search(spark, codes, queries, k=7, cell_rows=cell_rows)
    assert actual == list(brute_force_search(codes, queries, 7))


def test_skips_invalid_codes_and_returns_all_when_fewer_than_k(spark):
    codes = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\x07"),
        (3, None),
        (4, b""),
        (None, b"\x00"),
    ]
    queries = [(1, b"\x00"), (1, b"\x00"), (2, None), (3, b""), (4, b"abc")]
    assert run_search(spark, [*codes, (5, b"\x00\x00")], queries) == [
        (1, 1, 1, 0),
        (1, 2, 2, 3),
    ]


def test_sign_code_packs_most_significant_bit_first(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.5, -0.0, 3.0],
        [],
        None,
        [1.0],
    ]
    codes_df = (
        make_df(spark, vector=vectors).coalesce(1).select(sign_code(col("vector")))
    )
    assert [code for (code,) in codes_df.collect()] == [b"\x86\x80", b"", b"", b"\x80"]
