"""GeoTIFF encoding and decoding for executor-side stages.

Only what the jobs need, from the TIFF 6.0 and OGC GeoTIFF 1.1 specifications:
classic (32-bit offset) TIFF in either byte order; tiled or stripped layout;
chunky or planar samples; no compression, Deflate, or Deflate with horizontal
differencing; 8- to 64-bit integer and float samples; north-up georeferencing
(pixel scale + tie point) in EPSG:4326 or a projected EPSG code.  NoData and
metadata use the widely read GDAL tags (42113 and 42112).  Anything else is
rejected with a message naming the unsupported feature.

Encoding works block by block, so a writer can compress blocks in parallel
and assemble a file from compressed blocks (:func:`assemble`).
"""

from __future__ import annotations

import io
import math
import os
import re
import struct
import uuid
import zlib
from dataclasses import dataclass, field
from xml.sax.saxutils import escape

import numpy as np

from tessera.session import local_path

# TIFF tag numbers used here.
T_WIDTH, T_LENGTH, T_BITS, T_COMPRESSION, T_PHOTOMETRIC = 256, 257, 258, 259, 262
T_STRIP_OFFSETS, T_SPP, T_ROWS_PER_STRIP, T_STRIP_COUNTS = 273, 277, 278, 279
T_PLANAR, T_PREDICTOR = 284, 317
T_TILE_WIDTH, T_TILE_LENGTH, T_TILE_OFFSETS, T_TILE_COUNTS = 322, 323, 324, 325
T_EXTRA_SAMPLES, T_SAMPLE_FORMAT = 338, 339
T_PIXEL_SCALE, T_TIEPOINT, T_GEOKEYS = 33550, 33922, 34735
T_GDAL_METADATA, T_GDAL_NODATA = 42112, 42113

# TIFF field types: code -> (struct letter, size).
FIELD_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 5: ("II", 8), 6: ("b", 1),
               7: ("B", 1), 8: ("h", 2), 9: ("i", 4), 10: ("ii", 8), 11: ("f", 4), 12: ("d", 8), 16: ("Q", 8)}

# Cell type name <-> numpy dtype.
CELL_DTYPES = {
    "uint8": np.uint8, "int8": np.int8, "uint16": np.uint16, "int16": np.int16,
    "uint32": np.uint32, "int32": np.int32, "float32": np.float32, "float64": np.float64,
}

# GeoKey ids (OGC GeoTIFF 1.1).
GK_MODEL_TYPE, GK_RASTER_TYPE, GK_GEOGRAPHIC_TYPE, GK_ANGULAR_UNITS = 1024, 1025, 2048, 2054
GK_PROJECTED_TYPE, GK_LINEAR_UNITS = 3072, 3076


class UnsupportedTiff(ValueError):
    """The file uses a TIFF feature this reader does not implement."""


@dataclass
class Georef:
    """North-up georeferencing: top-left corner, pixel size and EPSG code."""

    origin_x: float
    origin_y: float
    pixel_width: float
    pixel_height: float  # negative for north-up rasters
    epsg: int


@dataclass
class RasterHeader:
    width: int
    height: int
    bands: int
    dtype: np.dtype
    georef: Georef | None
    nodata: float | None
    tags: dict[str, str] = field(default_factory=dict)
    band_tags: list[dict[str, str]] = field(default_factory=list)
    tiled: bool = True
    block_width: int = 0
    block_height: int = 0
    planar: int = 1
    compression: int = 1
    predictor: int = 1
    offsets: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    byteorder: str = "<"

    @property
    def cell_type(self) -> str:
        for name, dt in CELL_DTYPES.items():
            if np.dtype(dt) == self.dtype:
                return name
        return str(self.dtype)


def cell_dtype(cell_type: str) -> np.dtype:
    try:
        return np.dtype(CELL_DTYPES[cell_type])
    except KeyError:
        raise UnsupportedTiff(f"cell type {cell_type!r} cannot be written") from None


def _sample_format(dtype: np.dtype) -> int:
    return 3 if dtype.kind == "f" else (2 if dtype.kind == "i" else 1)


def nodata_text(nodata: float | None) -> str | None:
    if nodata is None:
        return None
    if isinstance(nodata, float) and math.isnan(nodata):
        return "nan"
    return repr(int(nodata)) if float(nodata).is_integer() else repr(float(nodata))


def metadata_xml(tags: dict[str, str], band_tags: list[dict[str, str]]) -> str | None:
    items = [f'<Item name="{escape(k, {chr(34): "&quot;"})}">{escape(str(v))}</Item>' for k, v in tags.items()]
    for i, bt in enumerate(band_tags):
        for k, v in bt.items():
            items.append(f'<Item name="{escape(k, {chr(34): "&quot;"})}" sample="{i}">{escape(str(v))}</Item>')
    if not items:
        return None
    return "<GDALMetadata>" + "".join(items) + "</GDALMetadata>"


def parse_metadata_xml(text: str, bands: int) -> tuple[dict[str, str], list[dict[str, str]]]:
    import xml.etree.ElementTree as ET

    tags: dict[str, str] = {}
    band_tags: list[dict[str, str]] = [dict() for _ in range(bands)]
    root = ET.fromstring(text)
    for item in root.iter("Item"):
        name = item.get("name")
        value = item.text or ""
        sample = item.get("sample")
        if item.get("role"):
            continue
        if sample is None:
            tags[name] = value
        elif 0 <= int(sample) < bands:
            band_tags[int(sample)][name] = value
    return tags, band_tags


def encode_block(block: np.ndarray, compress: bool = True, level: int = 6) -> bytes:
    """Bytes of one tile of one band (planar layout), little-endian."""
    raw = np.ascontiguousarray(block.astype(block.dtype.newbyteorder("<"), copy=False)).tobytes()
    return zlib.compress(raw, level) if compress else raw


def pad_block(values: np.ndarray, block_w: int, block_h: int, fill) -> np.ndarray:
    """Pad a partial edge block to the full block size with ``fill``."""
    h, w = values.shape
    if h == block_h and w == block_w:
        return values
    out = np.full((block_h, block_w), fill, dtype=values.dtype)
    out[:h, :w] = values
    return out


def _geokeys(epsg: int) -> list[int]:
    if epsg == 4326:
        keys = [(GK_MODEL_TYPE, 0, 1, 2), (GK_RASTER_TYPE, 0, 1, 1), (GK_GEOGRAPHIC_TYPE, 0, 1, 4326),
                (GK_ANGULAR_UNITS, 0, 1, 9102)]
    else:
        keys = [(GK_MODEL_TYPE, 0, 1, 1), (GK_RASTER_TYPE, 0, 1, 1), (GK_PROJECTED_TYPE, 0, 1, epsg),
                (GK_LINEAR_UNITS, 0, 1, 9001)]
    out = [1, 1, 0, len(keys)]
    for k in keys:
        out.extend(k)
    return out


def assemble(width: int, height: int, dtype: np.dtype, bands: int, block_w: int, block_h: int,
             blocks: dict[tuple[int, int, int], bytes], georef: Georef | None, nodata: float | None,
             tags: dict[str, str] | None = None, band_tags: list[dict[str, str]] | None = None,
             compressed: bool = True) -> bytes:
    """Build a tiled, planar, little-endian GeoTIFF from encoded blocks.

    ``blocks`` maps (band, block_col, block_row) to bytes from
    :func:`encode_block`.  Missing blocks are filled with one shared NoData
    block per band (or zeros when there is no NoData value).
    """
    dtype = np.dtype(dtype)
    nbx = (width + block_w - 1) // block_w
    nby = (height + block_h - 1) // block_h
    fill = nodata if nodata is not None else 0
    empty = encode_block(np.full((block_h, block_w), fill, dtype=dtype), compressed)

    body = io.BytesIO()
    base = 8  # image data follows the 8-byte header
    offsets, counts = [], []
    empty_offset = None
    for b in range(bands):
        for by in range(nby):
            for bx in range(nbx):
                data = blocks.get((b, bx, by))
                if data is None:
                    if empty_offset is None:
                        empty_offset = base + body.tell()
                        body.write(empty)
                    offsets.append(empty_offset)
                    counts.append(len(empty))
                else:
                    offsets.append(base + body.tell())
                    body.write(data)
                    counts.append(len(data))
                if body.tell() % 2:
                    body.write(b"\0")

    entries: list[tuple[int, int, list]] = [
        (T_WIDTH, 4, [width]), (T_LENGTH, 4, [height]), (T_BITS, 3, [dtype.itemsize * 8] * bands),
        (T_COMPRESSION, 3, [8 if compressed else 1]), (T_PHOTOMETRIC, 3, [1]), (T_SPP, 3, [bands]),
        (T_PLANAR, 3, [2]), (T_TILE_WIDTH, 3, [block_w]), (T_TILE_LENGTH, 3, [block_h]),
        (T_TILE_OFFSETS, 4, offsets), (T_TILE_COUNTS, 4, counts),
        (T_SAMPLE_FORMAT, 3, [_sample_format(dtype)] * bands),
    ]
    if bands > 1:
        entries.append((T_EXTRA_SAMPLES, 3, [0] * (bands - 1)))
    if georef is not None:
        entries += [
            (T_PIXEL_SCALE, 12, [georef.pixel_width, -georef.pixel_height, 0.0]),
            (T_TIEPOINT, 12, [0.0, 0.0, 0.0, georef.origin_x, georef.origin_y, 0.0]),
            (T_GEOKEYS, 3, _geokeys(georef.epsg)),
        ]
    xml = metadata_xml(tags or {}, band_tags or [])
    if xml:
        entries.append((T_GDAL_METADATA, 2, [xml]))
    nd = nodata_text(nodata)
    if nd is not None:
        entries.append((T_GDAL_NODATA, 2, [nd]))
    entries.sort(key=lambda e: e[0])

    data = body.getvalue()
    ifd_offset = base + len(data)
    ifd_size = 2 + 12 * len(entries) + 4
    extra = io.BytesIO()
    ifd = io.BytesIO()
    ifd.write(struct.pack("<H", len(entries)))
    for tag, ftype, values in entries:
        if ftype == 2:
            payload = values[0].encode("utf-8") + b"\0"
            count = len(payload)
        else:
            letter, _ = FIELD_TYPES[ftype]
            payload = struct.pack("<" + letter * len(values), *values)
            count = len(values)
        if len(payload) <= 4:
            ifd.write(struct.pack("<HHI", tag, ftype, count) + payload.ljust(4, b"\0"))
        else:
            pos = ifd_offset + ifd_size + extra.tell()
            extra.write(payload)
            if extra.tell() % 2:
                extra.write(b"\0")
            ifd.write(struct.pack("<HHII", tag, ftype, count, pos))
    ifd.write(struct.pack("<I", 0))
    header = b"II" + struct.pack("<HI", 42, ifd_offset)
    return header + data + ifd.getvalue() + extra.getvalue()


def encode_raster(bands: list[np.ndarray], georef: Georef | None, nodata: float | None,
                  tags: dict[str, str] | None = None, band_tags: list[dict[str, str]] | None = None,
                  block: int = 256) -> bytes:
    """Encode whole 2-D band arrays (for small rasters such as chips and overviews)."""
    if not bands:
        raise ValueError("a raster needs at least one band")
    height, width = bands[0].shape
    dtype = bands[0].dtype
    bw = bh = min(block, max(16, 16 * math.ceil(max(width, height) / 16)))
    fill = nodata if nodata is not None else 0
    blocks = {}
    for b, arr in enumerate(bands):
        for by in range(0, height, bh):
            for bx in range(0, width, bw):
                part = pad_block(arr[by:by + bh, bx:bx + bw], bw, bh, fill)
                blocks[(b, bx // bw, by // bh)] = encode_block(part)
    return assemble(width, height, dtype, len(bands), bw, bh, blocks, georef, nodata, tags, band_tags)


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------

class _Reader:
    def __init__(self, f):
        self.f = f
        f.seek(0)
        head = f.read(8)
        if len(head) < 8:
            raise UnsupportedTiff("file is too short to be a TIFF")
        if head[:2] == b"II":
            self.bo = "<"
        elif head[:2] == b"MM":
            self.bo = ">"
        else:
            raise UnsupportedTiff("not a TIFF file (bad byte-order mark)")
        magic, self.ifd = struct.unpack(self.bo + "HI", head[2:8])
        if magic == 43:
            raise UnsupportedTiff("BigTIFF is not supported")
        if magic != 42:
            raise UnsupportedTiff("not a TIFF file (bad magic number)")

    def read_at(self, offset: int, size: int) -> bytes:
        self.f.seek(offset)
        data = self.f.read(size)
        if len(data) != size:
            raise UnsupportedTiff("file is truncated")
        return data

    def tags(self) -> dict[int, list]:
        n = struct.unpack(self.bo + "H", self.read_at(self.ifd, 2))[0]
        raw = self.read_at(self.ifd + 2, 12 * n)
        out: dict[int, list] = {}
        for i in range(n):
            tag, ftype, count = struct.unpack(self.bo + "HHI", raw[12 * i:12 * i + 8])
            if ftype not in FIELD_TYPES:
                continue
            letter, size = FIELD_TYPES[ftype]
            total = size * count
            payload = raw[12 * i + 8:12 * i + 12]
            if total > 4:
                off = struct.unpack(self.bo + "I", payload)[0]
                payload = self.read_at(off, total)
            else:
                payload = payload[:total]
            if ftype == 2:
                out[tag] = [payload.rstrip(b"\0").decode("utf-8", "replace")]
            else:
                out[tag] = list(struct.unpack(self.bo + letter * count, payload))
        return out


def _epsg_from_geokeys(keys: list[int]) -> int | None:
    if not keys or len(keys) < 4:
        return None
    n = keys[3]
    found = {}
    for i in range(n):
        kid, loc, _cnt, val = keys[4 + 4 * i: 8 + 4 * i]
        if loc == 0:
            found[kid] = val
    if found.get(GK_PROJECTED_TYPE) not in (None, 32767):
        return found[GK_PROJECTED_TYPE]
    if found.get(GK_GEOGRAPHIC_TYPE) not in (None, 32767):
        return found[GK_GEOGRAPHIC_TYPE]
    return None


def read_header(f) -> RasterHeader:
    """Parse the first image directory of an open binary file."""
    r = _Reader(f)
    t = r.tags()
    if T_WIDTH not in t or T_LENGTH not in t:
        raise UnsupportedTiff("image size tags are missing")
    spp = t.get(T_SPP, [1])[0]
    bits = t.get(T_BITS, [1])
    fmt = t.get(T_SAMPLE_FORMAT, [1])[0]
    if len(set(bits)) != 1:
        raise UnsupportedTiff("bands with different bit depths are not supported")
    kind = {1: "u", 2: "i", 3: "f"}.get(fmt)
    if kind is None or bits[0] not in (8, 16, 32, 64) or (kind == "f" and bits[0] < 32):
        raise UnsupportedTiff(f"sample format {fmt} with {bits[0]} bits is not supported")
    dtype = np.dtype(f"{r.bo}{kind}{bits[0] // 8}")
    compression = t.get(T_COMPRESSION, [1])[0]
    if compression not in (1, 8, 32946):
        raise UnsupportedTiff(f"compression {compression} is not supported (only none and Deflate)")
    predictor = t.get(T_PREDICTOR, [1])[0]
    if predictor not in (1, 2):
        raise UnsupportedTiff(f"predictor {predictor} is not supported")
    tiled = T_TILE_WIDTH in t
    width, height = t[T_WIDTH][0], t[T_LENGTH][0]
    if tiled:
        bw, bh = t[T_TILE_WIDTH][0], t[T_TILE_LENGTH][0]
        offsets, counts = t[T_TILE_OFFSETS], t[T_TILE_COUNTS]
    else:
        bw, bh = width, t.get(T_ROWS_PER_STRIP, [height])[0]
        bh = min(bh, height)
        offsets, counts = t[T_STRIP_OFFSETS], t[T_STRIP_COUNTS]
    georef = None
    if T_PIXEL_SCALE in t and T_TIEPOINT in t:
        sx, sy = t[T_PIXEL_SCALE][0], t[T_PIXEL_SCALE][1]
        i, j, _, x, y, _ = t[T_TIEPOINT][:6]
        epsg = _epsg_from_geokeys(t.get(T_GEOKEYS, []))
        georef = Georef(x - i * sx, y + j * sy, sx, -sy, epsg or 0)
    nodata = None
    if T_GDAL_NODATA in t:
        txt = t[T_GDAL_NODATA][0].strip()
        nodata = float("nan") if txt.lower() == "nan" else float(txt)
    tags, band_tags = {}, [dict() for _ in range(spp)]
    if T_GDAL_METADATA in t:
        tags, band_tags = parse_metadata_xml(t[T_GDAL_METADATA][0], spp)
    return RasterHeader(width, height, spp, dtype, georef, nodata, tags, band_tags, tiled, bw, bh,
                        t.get(T_PLANAR, [1])[0], compression, predictor, offsets, counts, r.bo)


def _decode_block(h: RasterHeader, raw: bytes, samples: int) -> np.ndarray:
    if h.compression in (8, 32946):
        raw = zlib.decompress(raw)
    arr = np.frombuffer(raw, dtype=h.dtype)
    need = h.block_width * h.block_height * samples
    if arr.size < need:
        # Last strip of a stripped image may be short.
        arr = np.concatenate([arr, np.zeros(need - arr.size, dtype=h.dtype)])
    arr = arr[:need].reshape(h.block_height, h.block_width, samples)
    if h.predictor == 2:
        if h.dtype.kind == "f":
            raise UnsupportedTiff("horizontal differencing of float samples is not supported")
        arr = np.cumsum(arr, axis=1, dtype=h.dtype)
    return arr


def read_window(f, h: RasterHeader, band: int, col_off: int, row_off: int, width: int,
                height: int) -> np.ndarray:
    """Read one band's window, decoding only the blocks it touches."""
    out = np.zeros((height, width), dtype=h.dtype.newbyteorder("="))
    nbx = (h.width + h.block_width - 1) // h.block_width
    nby = (h.height + h.block_height - 1) // h.block_height
    bx0, bx1 = col_off // h.block_width, (col_off + width - 1) // h.block_width
    by0, by1 = row_off // h.block_height, (row_off + height - 1) // h.block_height
    r = _Reader(f)
    for by in range(by0, min(by1, nby - 1) + 1):
        for bx in range(bx0, min(bx1, nbx - 1) + 1):
            if h.planar == 2:
                idx = band * nbx * nby + by * nbx + bx
                samples, pick = 1, 0
            else:
                idx = by * nbx + bx
                samples, pick = h.bands, band
            if h.counts[idx] == 0:
                continue
            block = _decode_block(h, r.read_at(h.offsets[idx], h.counts[idx]), samples)[:, :, pick]
            x0, y0 = bx * h.block_width, by * h.block_height
            sx0, sy0 = max(col_off, x0), max(row_off, y0)
            sx1 = min(col_off + width, x0 + h.block_width, h.width)
            sy1 = min(row_off + height, y0 + h.block_height, h.height)
            if sx1 <= sx0 or sy1 <= sy0:
                continue
            out[sy0 - row_off:sy1 - row_off, sx0 - col_off:sx1 - col_off] = \
                block[sy0 - y0:sy1 - y0, sx0 - x0:sx1 - x0]
    return out


# ---------------------------------------------------------------------------
# Files on local or remote storage.
# ---------------------------------------------------------------------------

def _fs_and_path(path: str):
    """The store and the path within it; None as the store for a mounted file system."""
    local = local_path(path)
    if local is not None:
        return None, local
    from pyarrow import fs as pafs

    # Spark's names for the S3 connector, which pyarrow knows by one name.
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def open_input(path: str):
    fs, p = _fs_and_path(path)
    if fs is None:
        return open(p, "rb")
    return fs.open_input_file(p)


def write_atomic(path: str, data: bytes) -> None:
    """Write under a temporary name in the target folder, then rename into place."""
    fs, p = _fs_and_path(path)
    tmp = f"{os.path.dirname(p)}/.{os.path.basename(p)}.{uuid.uuid4().hex}.tmp"
    if fs is None:
        os.makedirs(os.path.dirname(p) or ".", exist_ok=True)
        with open(tmp, "wb") as out:
            out.write(data)
        os.replace(tmp, p)
    else:
        fs.create_dir(os.path.dirname(p), recursive=True)
        with fs.open_output_stream(tmp) as out:
            out.write(data)
        fs.move(tmp, p)
