"""Copy frames between TIFF containers (TIFF 6.0, section 2) without decoding the pixel data."""

import hashlib
import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

WIDTH = 256
HEIGHT = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
PHOTOMETRIC = 262
ROWS_PER_STRIP = 278
STRIP_OFFSETS = 273
STRIP_SIZES = 279
TILE_OFFSETS = 324
TILE_SIZES = 325
SHORT, LONG = 3, 4

_BYTE_ORDERS = {b"II*\x00": "<", b"MM\x00*": ">"}
_TYPE_SIZES = {
    1: 1,
    2: 1,
    3: 2,
    4: 4,
    5: 8,
    6: 1,
    7: 1,
    8: 2,
    9: 4,
    10: 8,
    11: 4,
    12: 8,
}
# These tags point to other image file directories (IFDs), which are not copied with the frame.
_IFD_POINTER_TAGS = (330, 34665, 34853)


class Frame(NamedTuple):
    byte_order: str
    tags: dict[int, tuple[int, bytes]]
    blocks: list[bytes]

    def numbers(self, tag: int) -> tuple[int, ...]:
        field_type, raw = self.tags[tag]
        return struct.unpack(
            f"{self.byte_order}{len(raw) // _TYPE_SIZES[field_type]}{'H' if field_type == SHORT else 'I'}",
            raw,
        )

    def block_tags(self) -> tuple[int, int]:
        return (
            (TILE_OFFSETS, TILE_SIZES)
            if TILE_OFFSETS in self.tags
            else (STRIP_OFFSETS, STRIP_SIZES)
        )

    @property
    def pixels(self) -> bytes:
        return b"".join(self.blocks)


def _read_bytes(content: bytes, start: int, size: int) -> bytes:
    if start + size > len(content):
        raise ValueError(
            f"the TIFF ends at byte {len(content)}, but needs {start + size}"
        )
    return content[start : start + size]


def read_frames(content: bytes | None) -> Iterator[Frame]:
    """Yield the frames in order. A corrupt frame raises only when iteration reaches it."""
    byte_order = _BYTE_ORDERS.get((content or b"")[:4])
    if byte_order is None:
        raise ValueError("the content is not a TIFF")
    (ifd_offset,) = struct.unpack(f"{byte_order}I", _read_bytes(content, 4, 4))
    visited = set()
    while ifd_offset or not visited:
        if ifd_offset < 8 or ifd_offset in visited:
            raise ValueError("the TIFF's chain of frames is broken")
        visited.add(ifd_offset)
        (entry_count,) = struct.unpack(
            f"{byte_order}H", _read_bytes(content, ifd_offset, 2)
        )
        ifd = _read_bytes(content, ifd_offset + 2, 12 * entry_count + 4)
        frame = Frame(byte_order, {}, [])
        for tag, field_type, count, value in struct.iter_unpack(
            f"{byte_order}HHI4s", ifd[:-4]
        ):
            if field_type in _TYPE_SIZES and tag not in _IFD_POINTER_TAGS:
                size = count * _TYPE_SIZES[field_type]
                raw = (
                    value[:size]
                    if size <= 4
                    else _read_bytes(
                        content, struct.unpack(f"{byte_order}I", value)[0], size
                    )
                )
                frame.tags[tag] = field_type, raw
        for offset, size in zip(*map(frame.numbers, frame.block_tags()), strict=True):
            frame.blocks.append(_read_bytes(content, offset, size))
        yield frame
        (ifd_offset,) = struct.unpack(f"{byte_order}I", ifd[-4:])


def make_grayscale_frame(width: int, height: int, pixels: bytes) -> Frame:
    """Build an uncompressed 8-bit grayscale frame."""
    if len(pixels) != width * height:
        raise ValueError(
            f"{len(pixels)} bytes of pixels don't fill {width} by {height}"
        )
    long_tags = {
        WIDTH: width,
        HEIGHT: height,
        ROWS_PER_STRIP: height,
        STRIP_SIZES: len(pixels),
    }
    short_tags = {BITS_PER_SAMPLE: 8, COMPRESSION: 1, PHOTOMETRIC: 1}
    tags = {tag: (LONG, struct.pack("<I", value)) for tag, value in long_tags.items()}
    return Frame(
        "<",
        tags
        | {tag: (SHORT, struct.pack("<H", value)) for tag, value in short_tags.items()},
        [pixels],
    )


def write_frames(frames: Sequence[Frame]) -> bytes:
    """Serialize the frames into a single TIFF. All frames must have the same byte order."""
    byte_order = frames[0].byte_order
    buffer = bytearray(
        next(
            signature
            for signature, order in _BYTE_ORDERS.items()
            if order == byte_order
        )
        + bytes(4)
    )

    def append_aligned(data: bytes) -> bytes:
        offset = struct.pack(f"{byte_order}I", len(buffer))
        buffer.extend(data + bytes(len(data) % 2))
        return offset

    ifd_pointer_pos = 4
    for frame in frames:
        tags = frame.tags | {
            frame.block_tags()[0]: (LONG, b"".join(map(append_aligned, frame.blocks)))
        }
        entries = [
            struct.pack(
                f"{byte_order}HHI4s",
                tag,
                field_type,
                len(raw) // _TYPE_SIZES[field_type],
                raw if len(raw) <= 4 else append_aligned(raw),
            )
            for tag, (field_type, raw) in sorted(tags.items())
        ]
        buffer[ifd_pointer_pos : ifd_pointer_pos + 4] = append_aligned(
            struct.pack(f"{byte_order}H", len(entries)) + b"".join(entries) + bytes(4)
        )
        ifd_pointer_pos = len(buffer) - 4
    return bytes(buffer)


def describe(content: bytes | None) -> dict:
    """Return the first frame's `width` and `height`, the number of `frames`, and `pixels_sha256` over all frames."""
    frames = list(read_frames(content))
    return {
        "width": frames[0].numbers(WIDTH)[0],
        "height": frames[0].numbers(HEIGHT)[0],
        "frames": len(frames),
        "pixels_sha256": hashlib.sha256(
            b"".join(frame.pixels for frame in frames)
        ).hexdigest(),
    }


def frame_splitter():
    """Return a backend function that splits a TIFF into single-frame TIFFs."""
    return lambda content: [write_frames([frame]) for frame in read_frames(content)]
