"""Tests for archive, CSV and JPEG ingestion. All corrupt inputs are synthetic."""

import csv
import hashlib
import io
import os
import zipfile
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from forecourt.plans import ingest, pricing
from forecourt.sources.jpeg import MAX_PIXELS_CONF_KEY
from forecourt.sources.storage import load_table
from forecourt.sources.tables import read_table
from tests.by_hand import row_to_image
from tests.support import read_rows, to_sorted_tuples, write_table

RED = (10, 20, 240)
GREEN = (30, 200, 40)
GREY = (90,)


@pytest.fixture(scope="module")
def jpeg(spark):
    """Return a function that encodes a solid-colour JPEG from a BGR or greyscale tuple."""
    jvm = spark._jvm

    def encode(colour, height=8, width=16):
        image_class = jvm.java.awt.image.BufferedImage
        image_type = (
            image_class.TYPE_BYTE_GRAY
            if len(colour) == 1
            else image_class.TYPE_3BYTE_BGR
        )
        image = image_class(width, height, image_type)
        buffer = jvm.java.io.ByteArrayOutputStream()
        image.getRaster().setDataElements(
            0, 0, width, height, bytes(colour[::-1]) * height * width
        )
        jvm.javax.imageio.ImageIO.write(image, "jpg", buffer)
        return bytes(buffer.toByteArray())

    return encode


def make_zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def write_archives(directory, *contents):
    rows = [
        {"archive_id": archive_id, "file_name": f"{archive_id}.zip", "content": content}
        for archive_id, content in enumerate(contents, start=1)
    ]
    write_table(directory, "archives", rows)
    return str(directory)


def write_files(directory, files):
    rows = [
        {
            "file_path": path,
            "written_at": datetime(2020, 1, day, tzinfo=UTC),
            "content": content,
        }
        for path, day, content in files
    ]
    write_table(directory, "photo_files", rows)
    return str(directory)


def test_large_archive_member_is_split_into_parts(spark, tmp_path):
    members = {"large": bytes(range(250)) * 10, "even": b"x" * 2000, "small": b"y"}
    input_dir = write_archives(tmp_path / "in", make_zip_bytes(members))
    assert set(
        to_sorted_tuples(
            ingest.archive_unpack(spark, input_dir, tmp_path, part_bytes=1000)
        )
    ) == {
        (1, path, len(data), hashlib.md5(data).hexdigest())
        for path, data in members.items()
    }
    parts = sorted(read_rows(tmp_path, "members"), key=lambda row: row["part"])
    reassembled = {
        path: b"".join(p["content"] for p in parts if p["path"] == path)
        for path in members
    }
    assert reassembled == members and len(parts) == 6


def test_photo_files_are_decoded_or_quarantined(spark, jpeg, tmp_path):
    files = [
        ("img/1.jpg", 1, jpeg(RED)),
        ("retake/001.jpg", 2, jpeg(GREEN, 5, 3)),
        ("2.jpg", 1, jpeg(GREY)),
        ("img/3.JPG", 1, jpeg(RED)),
        (f"img/{'9' * 19}.jpg", 1, jpeg(RED)),
        ("img/4.jpg", 1, None),
        ("img/5.jpg", 1, b""),
        ("img/6.jpg", 1, b"<html>"),
        ("img/7.jpg", 1, jpeg(RED)[:200]),
        ("img/8.jpg", 1, jpeg(RED, 200, 200)[:-300]),
    ]
    input_dir = write_files(tmp_path / "in", files)
    ingest.photo_ingest(spark, input_dir, tmp_path)
    report = {
        path: fields
        for path, *fields in ingest.photo_ingest(spark, input_dir, tmp_path).collect()
    }
    expected_rows = [
        (1, True, 8, 16, *RED),
        (1, True, 5, 3, *GREEN),
        (2, True, 8, 16, *GREY * 3),
        *[(None, True, 8, 16, *RED)] * 2,
        *[(sell_id, False, *[None] * 5) for sell_id in range(4, 9)],
    ]
    for (path, *_), expected in zip(files, expected_rows, strict=True):
        assert tuple(report[path][:4]) == expected[:4]
        assert report[path][4:] == pytest.approx(list(expected[4:]), abs=2)
    decoded = read_rows(tmp_path, "decoded_photos")
    assert sorted((row["sell_id"], row_to_image(row).shape) for row in decoded) == [
        (1, (5, 3, 3)),
        (2, (8, 16, 3)),
    ]
    reason_counts = Counter(
        row["reason"] for row in read_rows(tmp_path, "quarantined_files")
    )
    assert reason_counts == {"misnamed": 2, "unreadable": 5}


def test_cmyk_jpeg_is_converted_to_bgr(spark, tmp_path):
    jvm = spark._jvm
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    raster = jvm.java.awt.image.Raster.createInterleavedRaster(0, 16, 8, 4, None)
    # JPEG files store CMYK inverted: this is 0% cyan, 50% magenta, 100% yellow and 20% black.
    raster.setDataElements(0, 0, 16, 8, bytes([255, 128, 0, 204]) * 128)
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(jvm.javax.imageio.IIOImage(raster, None, None))
    stream.close()
    input_dir = write_files(tmp_path, [("1.jpg", 1, bytes(buffer.toByteArray()))])
    (row,) = ingest.photo_ingest(spark, input_dir).collect()
    assert row["readable"] and row[-3:] == pytest.approx((0, 102, 204), abs=3)


def test_image_over_pixel_limit_is_quarantined_as_too_large(
    spark, jpeg, tmp_path, configure
):
    configure({MAX_PIXELS_CONF_KEY: "128"})
    input_dir = write_files(
        tmp_path / "in", [("1.jpg", 1, jpeg(RED)), ("2.jpg", 1, jpeg(RED, 9))]
    )
    ingest.photo_ingest(spark, input_dir, tmp_path)
    assert to_sorted_tuples(load_table(spark, tmp_path, "quarantined_files")) == [
        ("2.jpg", "too large")
    ]


def test_decoded_pixels_match_spark_image_data_source(spark, tiny_dir, tmp_path):
    (tmp_path / "img").mkdir()
    report = ingest.photo_ingest(spark, tiny_dir, tmp_path).dropna().collect()
    id_by_path = {row["file_path"]: row["sell_id"] for row in report}
    for file in sorted(
        read_rows(tiny_dir, "photo_files"), key=lambda file: file["written_at"]
    ):
        if file["file_path"] in id_by_path:
            (tmp_path / "img" / str(id_by_path[file["file_path"]])).write_bytes(
                file["content"]
            )
    images = (
        spark.read.format("image")
        .load(str(tmp_path / "img"))
        .select("image.*")
        .collect()
    )
    decoded = {
        row["sell_id"]: row["pixels"] for row in read_rows(tmp_path, "decoded_photos")
    }
    assert len(images) == len(decoded) > 10
    for image in images:
        expected = np.frombuffer(image["data"], np.uint8).repeat(
            3 // image["nChannels"]
        )
        assert decoded[int(image["origin"].rpartition("/")[2])] == expected.tobytes()


@pytest.mark.usefixtures("either_size")
def test_merge_upserts_latest_readable_file_and_is_idempotent(spark, jpeg, tmp_path):
    files = [
        ("img/2.jpg", 5, jpeg(RED, 3, 3)),
        ("retake/2.jpg", 4, jpeg(RED, 4, 4)),
        ("z/2.jpg", 6, b"broken"),
        ("img/3.jpg", 1, jpeg(RED, 5, 5)),
        ("retake/3.jpg", 1, jpeg(GREEN, 6, 6)),
        ("img/1.jpg", 9, None),
        ("img/cover.jpg", 9, jpeg(RED)),
    ]
    valid = {"height": 1, "width": 2, "channels": 1, "pixels": b"ab"}
    stored = [valid | {"sell_id": 1}] * 2 + [
        valid | {"sell_id": 2},
        {"sell_id": 3},
        {"sell_id": 4},
    ]
    input_dir, output_dir, rerun_dir = (
        tmp_path / name for name in ("in", "once", "twice")
    )
    write_table(input_dir, "photos", stored)
    assert to_sorted_tuples(
        ingest.photo_store_merge(spark, write_files(input_dir, files), output_dir)
    ) == [
        (1, "kept", None, 1, 2),
        (2, "replaced", "img/2.jpg", 3, 3),
        (3, "added", "retake/3.jpg", 6, 6),
    ]
    ingest.photo_store_merge(spark, write_files(output_dir, files), rerun_dir)
    merged = to_sorted_tuples(read_table(spark, output_dir, "photos"))
    assert [row[:4] for row in merged] == [(1, 1, 2, 1), (2, 3, 3, 3), (3, 6, 6, 3)]
    assert merged == to_sorted_tuples(read_table(spark, rerun_dir, "photos"))
    with pytest.raises(ValueError, match="would replace the input"):
        ingest.photo_store_merge(spark, input_dir, f"{input_dir}/")
    assert len(read_rows(input_dir, "photos")) == len(stored)


def assert_imported(spark, directory, price, colour):
    assert to_sorted_tuples(pricing.baseline_submission(spark, directory)) == [
        (2, price, True)
    ]
    (photo,) = read_table(spark, directory, "photos").collect()
    assert row_to_image(photo).mean(axis=(0, 1)) == pytest.approx(colour, abs=2)
