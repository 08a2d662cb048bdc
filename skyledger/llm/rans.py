"""Static range asymmetric numeral system (rANS) codec for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Ids are assigned
round-robin to coders (lanes) with 64-bit states that share one stream of 32-bit words. The layout is little-endian:

    header       "RANS", number of lanes (32 bits), number of ids (64), CRC-32 of the frequency table (32)
    checkpoints  one for every 512 ids per lane: word offset (64), CRC-32 of the segment's ids (32), all lane states
    words

Decoding can start at any checkpoint.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
STEPS_PER_SEGMENT = 512

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIQI")
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails an integrity check."""


class FrequencyTable:
    """Quantized token frequencies: how many of the 2 ** PRECISION_BITS slots are allocated to each id."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = zlib.crc32(frequencies.astype("<u4"))

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table that reserves one slot per observed id and allocates the rest in proportion to `counts`."""
        remaining_slots = 2**PRECISION_BITS - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError("There are more distinct ids than slots.")
        frequencies = (counts / max(counts.sum(), 1) * remaining_slots).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def ids_by_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a non-empty array of token ids as a block. The final step is padded by repeating the last id."""
    n_lanes = min(MAX_LANES, -(-len(ids) // STEPS_PER_SEGMENT))
    ids_by_step = np.pad(ids.astype("<u4"), (0, -len(ids) % n_lanes), "edge").reshape(
        -1, n_lanes
    )
    checkpoints = np.zeros(
        -(-len(ids_by_step) // STEPS_PER_SEGMENT), _checkpoint_dtype(n_lanes)
    )
    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    n_emitted_words = 0
    for segment_index in reversed(range(len(checkpoints))):
        segment = ids_by_step[segment_index * STEPS_PER_SEGMENT :][:STEPS_PER_SEGMENT]
        frequencies = table.frequencies[segment]
        first_slots = table.first_slots[segment]
        if not frequencies.all():
            raise ValueError("An id has no slot in the frequency table.")
        for frequency, first_slot in zip(frequencies[::-1], first_slots[::-1]):
            renorm_lanes = np.flatnonzero(states >= frequency << (63 - PRECISION_BITS))
            words.append(states[renorm_lanes].astype("<u4"))
            n_emitted_words += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequency)
            states = (quotient << PRECISION_BITS) + remainder + first_slot
        checkpoints[segment_index] = n_emitted_words, zlib.crc32(segment), states
    checkpoints["place"] = n_emitted_words - checkpoints["place"]
    header = _HEADER.pack(_MAGIC, n_lanes, len(ids), table.checksum)
    return header + checkpoints.tobytes() + np.concatenate(words[::-1]).tobytes()


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the token ids in `[start, stop)`. Only segments that overlap the range are decoded and verified."""
    try:
        magic, n_lanes, n_ids, table_checksum = _HEADER.unpack_from(block)
        segment_size = n_lanes * STEPS_PER_SEGMENT
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(n_lanes), -(-n_ids // segment_size), _HEADER.size
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    except (struct.error, ValueError, ArithmeticError) as error:
        raise CorruptBlockError("The block's header does not fit its size.") from error
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("The block was not written with this frequency table.")
    stop = n_ids if stop is None else min(stop, n_ids)
    segments = [
        _decode_segment(
            checkpoints[i],
            words,
            -(-min(segment_size, n_ids - i * segment_size) // n_lanes),
            table,
        )
        for i in range(start // segment_size, -(-stop // segment_size))
    ]
    return np.concatenate([np.empty(0, "<u4"), *segments])[start % segment_size :][
        : stop - start
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, n_steps: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].copy()
    offset = int(checkpoint["place"])
    ids = np.empty((n_steps, len(states)), "<u4")
    for step in range(n_steps):
        slots = states & (2**PRECISION_BITS - 1)
        ids[step] = step_ids = table.ids_by_slot[slots.view(np.int64)].astype(np.int64)
        states = (
            table.frequencies[step_ids] * (states >> PRECISION_BITS)
            + slots
            - table.first_slots[step_ids]
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        if offset + len(renorm_lanes) > len(words):
            raise CorruptBlockError("The block ends too soon.")
        states[renorm_lanes] = (
            states[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
        )
        offset += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint["checksum"]:
        raise CorruptBlockError("A segment fails its checksum.")
    return ids.ravel()


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
