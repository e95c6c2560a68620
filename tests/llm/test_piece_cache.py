import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firmwatch.llm.piece_cache import PieceCache


def encode_code_points(pieces: pa.Array) -> pa.ListArray:
    return pa.array(
        [list(map(ord, piece.strip())) for piece in pieces.to_pylist()],
        pa.list_(pa.uint32()),
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("a\0é ", min_size=1, max_size=30))),
    st.integers(1, 9),
    st.integers(1, 60),
)
def test_cache_collisions_and_overflows_do_not_change_ids(batches, n_slots, max_ids):
    cache = PieceCache(n_slots, max_ids)
    for pieces in 2 * [pa.array(batch, pa.large_string()) for batch in batches]:
        assert (
            cache.ids(pieces, encode_code_points).to_pylist()
            == encode_code_points(pieces).to_pylist()
        )


def test_only_new_and_oversized_pieces_miss_the_cache():
    encode_calls = []

    def spy_encode(pieces: pa.Array) -> pa.ListArray:
        encode_calls.append(pieces.to_pylist())
        return encode_code_points(pieces)

    cache = PieceCache()
    first_batch = ["a", 23 * "b", 24 * "b"]
    cache.ids(pa.array(first_batch), spy_encode)
    cache.ids(pa.array([*first_batch, "a\0", 25 * "b"]), spy_encode)
    assert encode_calls == [first_batch, [24 * "b", "a\0", 25 * "b"]]
