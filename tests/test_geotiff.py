"""GeoTIFF codec: round trips and files laid out by hand from the TIFF 6.0 layout."""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np
import pytest

from tessera.sources import geotiff as gt
from tessera.sources import png


def test_round_trip_tiled_planar():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 65535, size=(45, 70), dtype=np.uint16)
    b = rng.integers(0, 65535, size=(45, 70), dtype=np.uint16)
    data = gt.encode_raster([a, b], gt.Georef(100.0, 200.0, 20.0, -20.0, 32617), 0.0,
                            {"siteid": "12"}, [{"band_name": "b02"}, {"band_name": "b03"}], block=32)
    f = io.BytesIO(data)
    h = gt.read_header(f)
    assert (h.width, h.height, h.bands, h.cell_type, h.nodata) == (70, 45, 2, "uint16", 0.0)
    assert h.georef == gt.Georef(100.0, 200.0, 20.0, -20.0, 32617)
    assert h.tags == {"siteid": "12"} and h.band_tags == [{"band_name": "b02"}, {"band_name": "b03"}]
    assert (gt.read_window(f, h, 1, 10, 5, 40, 40) == b[5:45, 10:50]).all()
    assert (gt.read_window(f, h, 0, 0, 0, 70, 45) == a).all()


def test_float_nan_nodata_round_trip():
    a = np.array([[1.5, np.nan], [np.nan, -2.0]])
    h_data = gt.encode_raster([a], gt.Georef(-78.7, 38.8, 0.01, -0.01, 4326), float("nan"))
    f = io.BytesIO(h_data)
    h = gt.read_header(f)
    assert np.isnan(h.nodata) and h.georef.epsg == 4326
    np.testing.assert_array_equal(gt.read_window(f, h, 0, 0, 0, 2, 2), a)


def _hand_tiff(byteorder: str, compress: bool, planar_chunky: bool) -> tuple[bytes, np.ndarray]:
    """A 3x2, 2-band uint16 stripped TIFF built field by field."""
    bo = "<" if byteorder == "II" else ">"
    img = np.array([[[1, 10], [2, 20], [3, 30]], [[4, 40], [5, 50], [6, 60]]], dtype=bo + "u2")
    raw = img.tobytes() if planar_chunky else np.ascontiguousarray(img.transpose(2, 0, 1)).tobytes()
    body = zlib.compress(raw) if compress else raw
    entries = [(256, 3, 1, 3), (257, 3, 1, 2), (258, 3, 2, None), (259, 3, 1, 8 if compress else 1),
               (262, 3, 1, 1), (273, 4, 1, None), (277, 3, 1, 2), (278, 3, 1, 2), (279, 4, 1, len(body)),
               (284, 3, 1, 1 if planar_chunky else 2), (339, 3, 2, None)]
    if not planar_chunky:
        raws = [zlib.compress(raw[: len(raw) // 2]), zlib.compress(raw[len(raw) // 2:])] if compress else [raw[:len(raw) // 2], raw[len(raw) // 2:]]
        body = b"".join(raws)
        entries[5] = (273, 4, 2, None)
        entries[8] = (279, 4, 2, None)
    ifd_off = 8 + len(body)
    extra_off = ifd_off + 2 + 12 * len(entries) + 4
    extra = b""
    ifd = struct.pack(bo + "H", len(entries))
    for tag, typ, count, val in entries:
        if tag == 258:
            ifd += struct.pack(bo + "HHI", tag, typ, count) + struct.pack(bo + "HH", 16, 16)
        elif tag == 339:
            ifd += struct.pack(bo + "HHI", tag, typ, count) + struct.pack(bo + "HH", 1, 1)
        elif tag == 273 and count == 1:
            ifd += struct.pack(bo + "HHII", tag, typ, count, 8)
        elif tag == 273:
            first = len(raws[0])
            ifd += struct.pack(bo + "HHII", tag, typ, count, extra_off + len(extra))
            extra += struct.pack(bo + "II", 8, 8 + first)
        elif tag == 279 and count == 2:
            ifd += struct.pack(bo + "HHII", tag, typ, count, extra_off + len(extra))
            extra += struct.pack(bo + "II", len(raws[0]), len(raws[1]))
        elif typ == 3:
            ifd += struct.pack(bo + "HHIH", tag, typ, count, val) + b"\0\0"
        else:
            ifd += struct.pack(bo + "HHII", tag, typ, count, val)
    ifd += struct.pack(bo + "I", 0)
    head = byteorder.encode() + struct.pack(bo + "HI", 42, ifd_off)
    return head + body + ifd + extra, img


@pytest.mark.parametrize("byteorder", ["II", "MM"])
@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("chunky", [True, False])
def test_reads_hand_built_files(byteorder, compress, chunky):
    data, img = _hand_tiff(byteorder, compress, chunky)
    f = io.BytesIO(data)
    h = gt.read_header(f)
    assert (h.width, h.height, h.bands, h.tiled) == (3, 2, 2, False)
    for band in range(2):
        np.testing.assert_array_equal(gt.read_window(f, h, band, 0, 0, 3, 2), img[:, :, band])
        np.testing.assert_array_equal(gt.read_window(f, h, band, 1, 1, 2, 1), img[1:2, 1:3, band])


def test_rejects_truncated_and_unsupported():
    data, _ = _hand_tiff("II", False, True)
    with pytest.raises(gt.UnsupportedTiff):
        gt.read_header(io.BytesIO(data[:20]))
    with pytest.raises(gt.UnsupportedTiff):
        gt.read_header(io.BytesIO(b"GIF89a" + b"\0" * 20))
    lzw = bytearray(data)
    # Patch the compression value (tag 259) to LZW, which is not supported.
    idx = lzw.find(struct.pack("<HHI", 259, 3, 1))
    lzw[idx + 8: idx + 10] = struct.pack("<H", 5)
    with pytest.raises(gt.UnsupportedTiff, match="compression"):
        gt.read_header(io.BytesIO(bytes(lzw)))


def test_png_round_trip():
    rgba = np.random.default_rng(3).integers(0, 255, size=(7, 5, 4), dtype=np.uint8)
    np.testing.assert_array_equal(png.decode_rgba(png.encode_rgba(rgba)), rgba)
