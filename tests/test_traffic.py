import base64
import json
import logging
import math

import numpy as np
import pytest

from millrace.plans.small import create_local_dataframe
from millrace.traffic import feeds, sql
from tests.build import collect_sorted_rows


def encode_pgm(pixels: list[list[int]]) -> bytes:
    return f"P5\n{len(pixels[0])} {len(pixels)}\n255\n".encode() + bytes(
        sum(pixels, [])
    )


def sent(image: bytes | str | None, **fields) -> dict:
    frame_data = base64.b64encode(image).decode() if isinstance(image, bytes) else image
    return {"camera_id": "CAM", "frame_data": frame_data, **fields}


ROAD_IMAGE = encode_pgm([[200, 200, 0, 210], [210, 200, 240, 210], [0, 0, 205, 230]])
BASE64_IMAGE = base64.b64encode(encode_pgm([[7, 7]])).decode()

# Synthetic messages and their expected statuses. Most are deliberately malformed.
FRAME_STATUS_CASES = [
    (sent(ROAD_IMAGE), "ok"),
    (sent(encode_pgm([[10]])), "ok"),
    (sent(ROAD_IMAGE + b"\0"), "bad_image"),
    (sent(ROAD_IMAGE[:-1]), "bad_image"),
    (sent(b"P5\n0 0\n255\n"), "bad_image"),
    (sent(b"P5\n99999999999 1\n255\n"), "bad_image"),
    (sent(b"P5 1 1 255 x"), "bad_image"),
    (sent(BASE64_IMAGE.rstrip("=")), "bad_base64"),
    (sent(f"{BASE64_IMAGE[:4]}\r\n\r\n{BASE64_IMAGE[4:]}"), "bad_base64"),
    (sent("QQ==QQ=="), "bad_base64"),
    (sent("Q==="), "bad_base64"),
    (sent(b"P5\n" + b"0" * 90 + b"1 1\n255\n."), "ok"),
    (sent(""), "no_data"),
    (sent(None), "no_data"),
    (sent(ROAD_IMAGE, camera_id=None), "no_camera"),
    ({"timestamp": math.nan}, "unreadable"),
    ('{"camera_id": "CAM", "frame_da', "unreadable"),
]


def test_merges_feeds_and_warns_on_missing_feed(spark, tmp_path, caplog):
    image = bytes(range(256))
    schema = "camera_id string, timestamp double, video_name string, frame_id int, image binary"
    paths = [str(tmp_path / name) for name in ("north", "absent", "south")]
    for path in paths[::2]:
        create_local_dataframe(
            spark, [("CAM", math.nan, None, 0, image)], schema
        ).write.parquet(path)
    with caplog.at_level(logging.WARNING):
        merged_rows = collect_sorted_rows(
            feeds.to_messages(feeds.read_feeds(spark, paths)), "feed", "payload"
        )
    assert "camera feed 1 is absent" in caplog.text
    expected = sent(image, timestamp=None, video_name=None, frame_id=0)
    parsed_messages = [(feed, json.loads(payload)) for feed, payload in merged_rows]
    assert parsed_messages == [(0, expected), (2, expected)]
    with pytest.raises(FileNotFoundError):
        feeds.read_feeds(spark, paths[1:2])
