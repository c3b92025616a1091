"""Properties of the helpers that run inside tasks."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallyloom.kernels import png, prefix_code
from tallyloom.kernels.arrays import iter_code_points
from tallyloom.kernels.lloyd import (
    Progress,
    StopRule,
    Totals,
    find_nearest_centroids,
    run_iterations,
)
from tests.support import brute_force, png_files

deterministic = settings(deadline=None, database=None, derandomize=True)
image_arrays = arrays(
    np.uint8, st.tuples(st.integers(1, 11), st.integers(1, 11), st.sampled_from([3, 4]))
)
grid_points = arrays(
    np.int64, st.tuples(st.integers(1, 40), st.just(2)), elements=st.integers(-9, 9)
)

# A picture made up for the test, and deliberately damaged versions of it.
VALID_PNG = png_files.encode(np.arange(48).reshape(4, 4, 3))
CORRUPT_PNGS = {
    "empty": [None, b""],
    "not a PNG": [b"GIF89a", VALID_PNG[1:]],
    "cut off": [VALID_PNG[:end] for end in range(8, len(VALID_PNG))],
    "checksum": [VALID_PNG[:20] + b"\xff" + VALID_PNG[21:]],
    "header": [png_files.SIGNATURE + png_files.build_chunk(b"IEND", b"")],
    "plain samples": [
        png_files.build_png(1, 1, bytes(2), colour_type=3),
        png_files.build_png(1, 1, bytes(2), 4, colour_type=0),
    ],
    "size": [
        png_files.build_png(w, h, bytes(8))
        for w, h in [(1, 1), (1, 3), (0, 1), (2**31 - 1, 2**31 - 1)]
    ],
    "filter": [png_files.build_png(1, 1, bytes([5, 0, 0, 0]))],
}


@deterministic
@given(image_arrays, st.lists(st.integers(0, 4), min_size=1), st.booleans())
def test_png_decoding_restores_any_picture(picture, filters, interlace):
    decoded = png.decode(png_files.encode(picture, filters, interlace))
    channels = picture.shape[2]
    assert np.array_equal(decoded[:, :, :channels], picture)
    assert (decoded[:, :, channels:] == 255).all()


@pytest.mark.parametrize("reason", CORRUPT_PNGS)
def test_png_decoding_says_why_it_refuses(reason):
    for data in CORRUPT_PNGS[reason]:
        with pytest.raises(png.ImageDecodeError, match=reason):
            png.decode(data)


@deterministic
@given(st.lists(st.text() | st.text("abc "), min_size=1))
def test_prefix_codes_break_ties_by_the_rule_and_round_trip(texts):
    code = prefix_code.build_huffman_code(Counter("".join(texts)))
    encoder, [(points, ends)] = prefix_code.Encoder(code), iter_code_points(
        pa.array(texts)
    )
    n_bits, unknown = encoder.measure(points, ends)
    coded = encoder.encode(points, ends, n_bits).to_pylist()
    assert code == brute_force.huffman(texts) and set(unknown) == {-1}
    assert n_bits.tolist() == [
        sum(len(code[symbol]) for symbol in text) for text in texts
    ]
    assert prefix_code.Decoder(code).decode(coded, np.diff(ends, prepend=0)) == texts


@pytest.mark.parametrize(
    "counts",
    [[1], [1] * 8, [1] * 512, range(1, 300), [2**n for n in range(70)]],
    ids=len,
)
def test_long_texts_decode_whether_or_not_their_code_falls_back_into_step(counts):
    code = prefix_code.build_huffman_code(
        {chr(0xFEFF + no): n for no, n in enumerate(counts)}
    )
    points = np.random.default_rng(0).choice(list(map(ord, code)), 9_000)
    ends = np.array([0, 4_001, 4_002, 9_000])
    encoder = prefix_code.Encoder(code)
    texts = ["".join(map(chr, own)) for own in np.split(points, ends[:-1])]
    coded = encoder.encode(points, ends, encoder.measure(points, ends)[0]).to_pylist()
    assert prefix_code.Decoder(code).decode(coded, np.diff(ends, prepend=0)) == texts


def test_code_lengths_follow_counts():
    code = prefix_code.build_huffman_code({"a": 5, " ": 4, "b": 3, "c": 2})
    assert [len(code[symbol]) for symbol in "a bc"] == [1, 2, 3, 3]
    assert prefix_code.build_huffman_code({"a": 9}) == {"a": "0"}


@deterministic
@given(grid_points, grid_points)
def test_integer_fits_match_brute_force_despite_ties(points, seeds):
    measure = partial(Totals.of, points, np.ones(len(points), np.int64))
    outcome, _ = run_iterations(
        measure, Progress(seeds), StopRule(total_shift=2, max_rounds=9)
    )
    centres, rounds, converged = brute_force.kmeans(
        points, seeds, lambda shifts, _: shifts.sum() < 2, 9, whole=True
    )
    assert (outcome.centres.tolist(), outcome.rounds, outcome.converged) == (
        centres.tolist(),
        rounds,
        converged,
    )


@pytest.mark.parametrize(
    "dimensions, offset", [(1, 0), (3, 0), (3, 1e9), (64, 0), (64, 1e6)]
)
def test_nearest_is_exact_on_many_points(dimensions, offset):
    points = np.random.default_rng(1).integers(0, 6, (5000, dimensions)) / 10 + offset
    expected = brute_force.squared_distances(points, points[:40])
    found, distances = find_nearest_centroids(points, points[:40])
    assert np.array_equal(found, expected.argmin(axis=1)) and np.array_equal(
        distances, expected.min(axis=1)
    )


def test_integer_means_stay_exact_beyond_the_precision_of_doubles():
    points = np.array([[700_001], [700_000]])
    weights = np.array([10**13, 1])
    assert Totals.of(points, weights, points[:1]).means(points[:1]).tolist() == [
        [700_000]
    ]
