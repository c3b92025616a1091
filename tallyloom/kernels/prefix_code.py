"""Huffman codes (Huffman, 1952), represented as mappings from characters to codewords of ``0`` and ``1``."""

import heapq
from collections.abc import Mapping
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa

NUM_CODE_POINTS = 0x110000


def build_huffman_code(counts: Mapping[str, int]) -> dict[str, str]:
    """Build the optimal prefix code for the given character counts. A single-character alphabet gets ``0``.

    The two lowest-weight nodes are merged first, and the lower one gets bit 0. Ties go to the most recently merged
    node, then to characters in code point order, so the result is deterministic.
    """
    heap = [(count, ord(symbol), symbol) for symbol, count in counts.items()]
    heapq.heapify(heap)
    for merge_no in range(1, len(counts)):
        (left_weight, _, left), (right_weight, _, right) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        heapq.heappush(heap, (left_weight + right_weight, -merge_no, (left, right)))

    code = {}
    stack = [(node, "") for _, _, node in heap]
    while stack:
        node, bits = stack.pop()
        if isinstance(node, str):
            code[node] = bits or "0"
        else:
            stack += [(node[0], bits + "0"), (node[1], bits + "1")]
    return code


class Encoder:
    """Measures and encodes batches of texts using lookup tables. Input comes from ``arrays.iter_code_points``."""

    # The first entries in the bit table are runs of zeros that pad a text to a byte boundary. Entry 0 is empty and
    # is also used for characters without a codeword.
    _PADDINGS = 8

    def __init__(self, code: Mapping[str, str]):
        entries = [
            *map(bytes, range(self._PADDINGS)),
            *(bytes(map(int, bits)) for bits in code.values()),
        ]
        self._bits = pa.array(entries, pa.large_binary())
        self._lengths = np.array(list(map(len, entries)))
        self._entry_of = np.zeros(NUM_CODE_POINTS, np.int32)
        self._entry_of[list(map(ord, code))] = np.arange(self._PADDINGS, len(entries))

    def measure(
        self, code_points: np.ndarray, end_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's encoded length in bits and its first unknown code point, or -1 if there is none."""
        entry_ids = self._entry_of.take(code_points)
        bit_offsets = np.concatenate([[0], np.cumsum(self._lengths.take(entry_ids))])
        first_unknown = np.full(len(end_offsets), -1)
        unknown_positions = np.flatnonzero(entry_ids == 0)
        text_indices, first_indices = np.unique(
            np.searchsorted(end_offsets, unknown_positions, "right"), return_index=True
        )
        first_unknown[text_indices] = code_points[unknown_positions[first_indices]]
        return np.diff(bit_offsets[end_offsets], prepend=0), first_unknown

    def encode(
        self, code_points: np.ndarray, end_offsets: np.ndarray, n_bits: np.ndarray
    ) -> pa.Array:
        """Encode each text, most significant bit first and zero-padded to a byte boundary."""
        entry_ids = np.insert(
            self._entry_of.take(code_points), end_offsets, -n_bits % 8
        )
        byte_offsets = np.concatenate([[0], np.cumsum(-(-n_bits // 8))])
        bits = np.frombuffer(
            self._bits.take(entry_ids).buffers()[2], np.uint8, 8 * byte_offsets[-1]
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(np.packbits(bits)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(end_offsets), buffers)


class Decoder:
    """Decodes texts four bits at a time using a state transition table with one state per codeword prefix."""

    def __init__(self, code: Mapping[str, str]):
        prefixes = sorted(
            {"", *(bits[:end] for bits in code.values() for end in range(len(bits)))}
        )
        states = {bits: state for state, bits in enumerate(prefixes)}
        code_points = {bits: ord(symbol) for symbol, bits in code.items()}
        bit_transitions = np.array(
            [[states.get(bits + bit, 0) for bit in "01"] for bits in prefixes], np.int32
        )
        bit_outputs = np.array(
            [[code_points.get(bits + bit, -1) for bit in "01"] for bits in prefixes],
            "<i4",
        )
        (state, nibble), nibble_outputs = np.divmod(np.arange(16 * len(states)), 16), []
        for bit in (nibble >> shift & 1 for shift in (3, 2, 1, 0)):
            nibble_outputs.append(bit_outputs[state, bit])
            state = bit_transitions[state, bit]
        self._next_row = (16 * state).tolist()
        self._points = np.column_stack(nibble_outputs)

    def decode(self, encoded: list[bytes], n_chars: np.ndarray) -> list[str]:
        """Decode the first ``n_chars`` characters of each text, discarding any produced by the padding bits."""
        data = np.frombuffer(b"".join(encoded), np.uint8)
        nibble_offsets = 2 * np.cumsum([0, *map(len, encoded)])
        nibbles = np.column_stack(np.divmod(data, 16)).tobytes()
        next_row = self._next_row
        row_sequences = (
            accumulate(nibbles[start:end], lambda row, nibble: next_row[row] + nibble)
            for start, end in pairwise(nibble_offsets)
        )
        rows = np.fromiter(chain.from_iterable(row_sequences), np.intp, len(nibbles))
        code_points = self._points.take(rows, axis=0)
        positions = np.flatnonzero(code_points >= 0)
        text = code_points.take(positions).tobytes().decode("utf-32-le")
        char_offsets = np.searchsorted(positions, 4 * nibble_offsets)
        return [
            text[start:stop]
            for start, stop in zip(
                char_offsets, np.minimum(char_offsets[:-1] + n_chars, char_offsets[1:])
            )
        ]
