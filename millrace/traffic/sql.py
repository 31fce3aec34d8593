"""DuckDB reference SQL for the traffic queries, used by the tests to verify the Spark jobs."""

from millrace.sources.sql import event_time, messages
from millrace.traffic.frames import FIELDS

# Images are parsed as hex, two digits per byte. The PGM header is 'P5\n<width> <height>\n255\n'.
_HEADER = "'^50350A((?:3[0-9])+)20((?:3[0-9])+)0A3235350A'"
_BASE64 = "'([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'"

IMAGES = f"""
    WITH decoded AS (
        SELECT *,
            CASE WHEN regexp_full_match(frame_data, {_BASE64}) THEN hex(from_base64(frame_data)) END
                AS digits,
            try_cast(decode(unhex(regexp_extract(digits, {_HEADER}, 1))) AS BIGINT) AS width,
            try_cast(decode(unhex(regexp_extract(digits, {_HEADER}, 2))) AS BIGINT) AS height,
            digits[len(regexp_extract(digits, {_HEADER})) + 1:] AS body,
            coalesce(width > 0 AND height > 0 AND len(body) = 2 * width * height, false) AS image_ok
        FROM ({messages("frame_messages", FIELDS)})
    )"""

_FRAMES = f"""{IMAGES},
    pixels AS (
        SELECT shard, log_offset, width, unnest(levels) AS level,
            unnest(range(len(levels))) AS place
        FROM (SELECT *, regexp_extract_all(body, '..') AS levels FROM decoded WHERE image_ok)
    ),
    boxes AS (
        SELECT *, MAP {{'C8': 'car', 'D2': 'bus', 'DC': 'truck', 'E6': 'motorbike'}}[level] AS class
        FROM pixels WHERE level IN ('C8', 'D2', 'DC', 'E6')
    ),
    vehicles AS (
        SELECT shard, log_offset, place, class FROM boxes
        WHERE NOT EXISTS (
            FROM boxes other
            WHERE (other.shard, other.log_offset, other.level)
                = (boxes.shard, boxes.log_offset, boxes.level)
                AND other.place = boxes.place - 1 AND boxes.place % boxes.width > 0
        ) AND NOT EXISTS (
            FROM boxes other
            WHERE (other.shard, other.log_offset, other.level)
                = (boxes.shard, boxes.log_offset, boxes.level)
                AND other.place = boxes.place - boxes.width
        )
    ),
    frames AS (
        SELECT shard, log_offset, camera_id, video_name, frame_id,
            coalesce(n, 0)::INTEGER AS n_vehicles, coalesce(classes, '') AS vehicle_type, image_ok,
            date_trunc('second', {event_time("timestamp")}) AS frame_time, received_at
        FROM decoded LEFT JOIN (
            SELECT shard, log_offset, count(*) AS n,
                string_agg(class, ',' ORDER BY place) AS classes
            FROM vehicles GROUP BY ALL
        ) USING (shard, log_offset)
        WHERE camera_id IS NOT NULL
    )"""

FRAME_COUNTS = f"{_FRAMES} SELECT * EXCLUDE (received_at) FROM frames"

MINUTE_TREND = f"""{_FRAMES}
    SELECT camera_id, date_trunc('minute', frame_time) AS minute, count(*) AS n_frames,
        sum(n_vehicles)::BIGINT AS n_vehicles, max(n_vehicles) AS max_vehicles
    FROM frames GROUP BY ALL"""

FRAME_STATUS = f"""{IMAGES}
    SELECT shard, log_offset, camera_id,
        CASE WHEN {" AND ".join(f'"{name}" IS NULL' for name in FIELDS)} THEN 'unreadable'
            WHEN camera_id IS NULL THEN 'no_camera'
            WHEN coalesce(frame_data, '') = '' THEN 'no_data'
            WHEN digits IS NULL THEN 'bad_base64'
            WHEN NOT image_ok THEN 'bad_image'
            ELSE 'ok' END AS status,
        CASE WHEN status IN ('ok', 'bad_image') THEN len(digits) // 2 END::INTEGER AS n_bytes,
        CASE WHEN status = 'ok' THEN width END::INTEGER AS width,
        CASE WHEN status = 'ok' THEN height END::INTEGER AS height
    FROM decoded"""

_KPIS = f"""{_FRAMES}
    SELECT count(*) AS n_frames, coalesce(sum(n_vehicles), 0)::BIGINT AS total_vehicles,
        count(DISTINCT camera_id) AS n_cameras, count(DISTINCT vehicle_type) AS n_type_lists,
        max(received_at) AS last_received_at"""

KPIS = f"{_KPIS} FROM frames"

LATEST_KPIS = f"""{_KPIS}
    FROM (FROM frames ORDER BY received_at DESC, shard DESC, log_offset DESC LIMIT 300)"""

BY_CAMERA_AND_TYPE = f"""{_FRAMES}
    SELECT camera_id, vehicle_type, count(*) AS n_frames, sum(n_vehicles)::BIGINT AS n_vehicles
    FROM frames GROUP BY ALL"""

TIME_TREND = f"""{_FRAMES}
    SELECT frame_time, vehicle_type, sum(n_vehicles)::BIGINT AS n_vehicles
    FROM frames GROUP BY ALL"""

CLASS_TOTALS = f"""{_FRAMES}
    SELECT camera_id, class AS vehicle_class, count(*) AS n_vehicles,
        count(DISTINCT (shard, log_offset)) AS n_frames,
        count(*) / sum(count(*)) OVER (PARTITION BY camera_id) AS share
    FROM vehicles JOIN frames USING (shard, log_offset)
    GROUP BY camera_id, class"""

RECENT_FRAMES = f"""{_FRAMES}
    SELECT shard, log_offset,
        row_number() OVER (ORDER BY received_at DESC, shard DESC, log_offset DESC)::INTEGER AS rank,
        camera_id, video_name, frame_id, n_vehicles, vehicle_type, frame_time
    FROM frames QUALIFY rank <= 20"""

FEED_HEALTH = f"""{_FRAMES}
    SELECT camera_id, count(*) AS n_frames, count(*) FILTER (NOT image_ok) AS n_bad_images,
        count(*) FILTER (delay > 60) AS n_late, max(delay) AS max_delay_s,
        max(frame_time) AS last_frame_time
    FROM (SELECT *, (floor(epoch(received_at)) - epoch(frame_time))::BIGINT AS delay FROM frames)
    GROUP BY camera_id"""
