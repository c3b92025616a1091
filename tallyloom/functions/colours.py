"""Pack and unpack integer pixels. A layout such as ``"argb"`` lists the 8-bit channels, most significant first."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.numeric import clamp

# A channel value v represents the intensity v / 256.
CHANNEL_LEVELS = 256


def unpack(packed: Column, layout: str = "argb") -> dict[str, Column]:
    """Unpack a signed or unsigned pixel into channel values from 0 to 255, keyed by channel letter."""
    return {
        name: F.shiftright(packed, shift).bitwiseAND(CHANNEL_LEVELS - 1).cast("int")
        for name, shift in _channel_shifts(layout)
    }


def pack_pixel(channels: Mapping[str, Column], layout: str = "argb") -> Column:
    """Pack channels into an unsigned pixel value, stored as a 64-bit integer."""
    return reduce(
        add,
        (
            F.shiftleft(channels[name].cast("bigint"), shift)
            for name, shift in _channel_shifts(layout)
        ),
    )


def to_intensity(channel: Column) -> Column:
    return channel / CHANNEL_LEVELS


def from_intensity(intensity: Column) -> Column:
    """Convert an intensity to a channel value, truncated and clamped to [0, 255]."""
    return clamp(intensity * CHANNEL_LEVELS, 0, CHANNEL_LEVELS - 1).cast("int")


def _channel_shifts(layout: str) -> list[tuple[str, int]]:
    return [(name, 8 * byte_index) for byte_index, name in enumerate(reversed(layout))]
