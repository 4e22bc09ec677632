"""A small test dataset with edge cases for every rule. All data, including the corrupted text, is synthetic."""

from datetime import datetime, timedelta, timezone
from itertools import cycle, pairwise
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOUBLES = pa.list_(pa.float64())
INTS = pa.list_(pa.int32())
MOMENT = pa.timestamp("us", "UTC")
VEC = pa.struct({"width": pa.int32(), "indices": INTS, "vals": DOUBLES})
SCHEMAS = {
    "digit_lines": dict(
        line_id="int64", folder="string", file_name="string", line="string"
    ),
    "digit_images": dict(
        image_id="int64",
        writer_id="int64",
        folder="string",
        captured_at=MOMENT,
        pixels=DOUBLES,
        label="int32",
    ),
    "scan_feed": dict(
        scan_id="int64",
        writer_id="int64",
        scanned_at=MOMENT,
        received_at=MOMENT,
        vec=VEC,
    ),
    "scan_labels": dict(scan_id="int64", label="int32", labelled_at=MOMENT),
    "prediction_log": dict(
        log_id="int64",
        image_id="int64",
        run_name="string",
        scored_at=MOMENT,
        prediction=DOUBLES,
    ),
    "output_lines": dict(run_name="string", line="string"),
    "vector_examples": dict(
        example_id="int64",
        site_id="int64",
        task="string",
        folder="string",
        recorded_at=MOMENT,
        features=DOUBLES,
        target=DOUBLES,
    ),
    "packed_examples": dict(packed_id="int64", input_size="int32", packed=DOUBLES),
    "flat_models": dict(model_name="string", topology=INTS, weights=DOUBLES),
    "site_models": dict(
        model_id="int64", site_id="int64", saved_at=MOMENT, topology=INTS
    ),
    "site_weights": dict(
        model_id="int64", layer="int32", src="int32", dst="int32", weight="double"
    ),
    "embeddings": dict(vec_id="int64", embedding=pa.list_(pa.float32()), label="int32"),
}

TOPOLOGIES = {
    "digits_main": [784, 100, 10],
    "digits_small": [784, 16, 10],
    "digits_deep": [784, 32, 16, 10],
    "digits_direct": [784, 10],
    "digits_start": [784, 32, 10],
    "gauge_base": [4, 6, 1],
    "response_start": [6, 12, 3],
    "tags_start": [12, 8, 6, 5],
    "embedding_start": [64, 8, 10],
    " Größe/1 ": [4, 1],
}

PIXEL_TEXTS = "510|-3|127.5|.5|64.|1.2e2|+1E-2| 51|51  |1e-999|NaN|1e999|Infinity||.|1d|0x1p3|1e|٣|5 |5 1|\x0b5"
LABEL_STRINGS = (
    "+7|07|-0|000000000000000000003|10|-1|7.0| 7|7 |99999999999999999999|٣|+"
)
VECTOR_PAIR_STRINGS = [
    "([0.5],[1])",
    "([.5,5.E-1],[+0.0,1e0])",
    "([0.9,0.9,0.1],[0.0,1.0,1.0])",
    "",
    "([],[])",
    "([0.5,0.5],[1.0])",
    "([0.5, 0.5],[1.0,0.0])",
    "([NaN],[1.0])",
    "([1e999],[1.0])",
    "([0.5,],[1.0,])",
    "([0.5],[1.0])([0.5],[1.0])",
    "([0.5],[1.0],[1.0])",
    "([0.5],[1.0]) ",
]


def timestamp_at_hour(hours):
    """Return a timestamp ``hours`` after midnight UTC on 9 March 2024, the day before a DST transition."""
    return datetime(2024, 3, 9, tzinfo=timezone.utc) + timedelta(hours=float(hours))


def make_invalid_vectors(values):
    """Return invalid variants of a vector: null, empty, wrong length, or with a null or non-finite element."""
    return [
        None,
        [],
        values[:-1],
        values * 2,
        *([invalid, *values[1:]] for invalid in (None, nan, inf, -inf)),
    ]


def build_tables():
    """Return each table's rows as tuples, keyed by table name."""
    rng = np.random.default_rng(7)
    site_models, site_weights = _make_site_tables(rng)
    return {
        "digit_lines": _make_digit_lines(rng),
        "digit_images": _make_digit_images(rng),
        "scan_feed": _make_scan_feed(rng),
        "scan_labels": _make_scan_labels(rng),
        "prediction_log": _make_prediction_log(rng),
        "output_lines": [
            *((run, line) for run in ("a", "A") for line in VECTOR_PAIR_STRINGS * 2),
            ("all bad", "("),
        ],
        "vector_examples": _make_vector_examples(rng),
        "packed_examples": _make_packed_examples(rng),
        "flat_models": _make_flat_models(rng),
        "site_models": site_models,
        "site_weights": site_weights,
        "embeddings": _make_embeddings(rng),
    }


def to_arrow(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows],
        pa.schema(SCHEMAS[name].items()),
    )


def write(data_dir, tables, num_files=3):
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(num_files):
            pq.write_table(
                to_arrow(name, rows[part::num_files]),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def _make_pixels(rng):
    return (rng.integers(0, 256, 784) * (rng.random(784) < 0.15)).tolist()


def _make_digit_lines(rng):
    def make_line(first_pixel="0", label="3"):
        return "\t".join([first_pixel, *map(str, _make_pixels(rng)[1:]), label])

    lines = [make_line(label=str(i % 10)) for i in range(30)]
    lines += [make_line(first_pixel=text) for text in PIXEL_TEXTS.split("|")] + [
        make_line(first_pixel="9" * 400)
    ]
    lines += [make_line(label=text) for text in LABEL_STRINGS.split("|")]
    lines += [
        "",
        "\t\t",
        " ",
        lines[0],
        lines[1] + "\t\t",
        "\t" + lines[2],
        lines[3][:500],
        lines[4] * 40,
    ]
    folders = cycle(["train", "test", "train", "Prüfung/1", "", "007"])
    return [
        (line_id, next(folders), f"file {line_id % 4}.tsv", text)
        for line_id, text in enumerate(lines)
    ]


def _make_digit_images(rng):
    duplicate_image = _make_pixels(rng)
    images = (
        [_make_pixels(rng) for _ in range(60)]
        + [duplicate_image] * 45
        + [[0] * 784, [1e6] * 784, [-3.5] * 784]
    )
    labels = (
        [int(rng.integers(9)) for _ in range(57)] + [None, 10, -1] + [2] * 48 + [5] * 8
    )
    return [
        (
            image_id,
            None if image_id % 11 == 0 else int(rng.choice([1, 1, 2, 3])),
            ["train", "train", "test", "Train"][image_id % 4],
            (
                None
                if image_id % 13 == 0
                else timestamp_at_hour(
                    rng.choice([0, 23.99, 24, 50, 6 * 24, 7 * 24, 30 * 24])
                )
            ),
            pixels,
            label,
        )
        for image_id, (pixels, label) in enumerate(
            zip(images + make_invalid_vectors(duplicate_image), labels, strict=True)
        )
    ]


def _make_scan_feed(rng):
    vecs = []
    for _ in range(10):
        dense = np.array(_make_pixels(rng)) / 255
        vecs += [
            (784, None, dense.tolist()),
            (784, np.flatnonzero(dense).tolist(), dense[dense != 0].tolist()),
        ]
    vecs += [
        (784, [], []),
        (784, [0, 783], [0.0, -2.0]),
        (3, [2], [1.0]),
        (1, None, [-0.0]),
        None,
        (None, [], []),
    ]
    vecs += [
        (784, indices, [1.0, 1.0])
        for indices in ([5, 5], [6, 5], [-1, 5], [5, 784], [None, 5], [5, None], [5])
    ]
    vecs += [
        (0, [], []),
        (784, None, [1.0]),
        (784, [1], None),
        (784, [1], [nan]),
        (784, [1], [None]),
    ]
    rows = [
        (
            scan_id,
            1,
            None if scan_id == 3 else timestamp_at_hour(scan_id / 3),
            timestamp_at_hour(scan_id),
            vec,
        )
        for scan_id, vec in enumerate(vecs)
    ]
    return rows + [rows[1]] * 20 + [rows[-1]] * 2


def _make_scan_labels(rng):
    rows = [
        (
            scan_id,
            int(rng.integers(10)),
            timestamp_at_hour(scan_id / 3 + rng.choice([-1, 0, 5, 23.5, 24, 25])),
        )
        for scan_id in range(45)
    ]
    rows += [(0, hour % 10, timestamp_at_hour(hour)) for hour in range(27)]
    rows += [(2, label, timestamp_at_hour(9)) for label in (None, -1, 3, 3, 4, 10)]
    return [*rows, (0, 1, timestamp_at_hour(24) + timedelta(microseconds=1))]


def _make_prediction_log(rng):
    predictions = [
        rng.choice([0.0, 0.1, 0.5, 0.9, 1.5], 10).tolist() for _ in range(150)
    ]
    predictions += [[0.3], [-0.0, 0.0] * 5, *make_invalid_vectors([0.1] * 10)]
    rows = [
        (
            log_id,
            int(rng.choice([4, rng.integers(130)])),
            "aAä"[log_id % 3],
            timestamp_at_hour(rng.integers(3) * 23),
            scores,
        )
        for log_id, scores in enumerate(predictions)
    ]
    return (
        rows
        + [rows[0]] * 80
        + [
            (900, 1, "one row", timestamp_at_hour(0), [0.2] * 10),
            (901, 1, "no row", timestamp_at_hour(0), None),
        ]
    )


def _make_vector_examples(rng):
    examples = []
    for task, input_width, output_width in [
        ("gauge", 4, 1),
        ("response", 6, 3),
        ("tags", 12, 5),
        ("xor", 2, 1),
        ("Gauge", 2, 2),
    ]:
        features, target = [0.5] * input_width, [0.5] * output_width
        examples += [
            (task, invalid, target) for invalid in make_invalid_vectors(features)
        ]
        examples += [
            (task, features, invalid) for invalid in make_invalid_vectors(target)
        ]
        examples += [
            (task, features, [1.5] * output_width),
            (task, features[1:], [0.5, *target]),
            (task, [nan], [2.0]),
        ]
        examples += [
            (
                task,
                rng.normal(size=input_width).tolist(),
                rng.random(output_width).tolist(),
            )
            for _ in range(45)
        ]
    examples += [
        ("tied", [1.0, 2.0], [0.0]),
        ("tied", [1.0], [0.0, 1.0]),
        ("never filled", None, [1.0]),
    ]
    return [
        (
            i - 100,
            None if i % 17 == 0 else int(rng.choice([1, 1, 2, 3, 9])),
            task,
            "test" if i % 5 == 0 else "train",
            None if i % 19 == 0 else timestamp_at_hour(rng.integers(-2, 8) * 12),
            features,
            target,
        )
        for i, (task, features, target) in enumerate(examples)
    ]


def _make_packed_examples(rng):
    rows = [
        (input_size, rng.normal(size=length).tolist())
        for input_size, length in [(4, 5), (6, 9), (5, 9), (1, 2)] * 6
    ]
    rows += [(size, [0.5] * 5) for size in (None, -1, 0, 5, 6)] + [
        (4, invalid) for invalid in make_invalid_vectors([0.5] * 5)
    ]
    rows_with_ids = [(packed_id, *row) for packed_id, row in enumerate(rows)]
    return rows_with_ids + [rows_with_ids[0]] * 15


def _make_flat_models(rng):
    models = {}
    for name, topology in TOPOLOGIES.items():
        layers = [
            rng.normal(0, 4 / fan_in**0.5, (fan_in + 1) * width)
            for fan_in, width in pairwise(topology)
        ]
        models[name] = (topology, np.concatenate(layers).round(3).tolist())
    models["Digits twin"] = models["digits_direct"]
    models |= {
        f"weights {i}": ([2, 1], weights)
        for i, weights in enumerate(make_invalid_vectors([0.5] * 3)[1:])
    }
    models |= {
        f"shape {i}": (topology, [0.5])
        for i, topology in enumerate([[], [1], [0, 1], [1, None], [-2, -1]])
    }
    models["huge"] = ([2_000_000_000, 2_000_000_000], [0.5])
    return [(name, *model) for name, model in models.items()]


def _make_site_tables(rng):
    topologies = [[4, 1], [4, 3, 1], [4, 2, 2, 1], [4, 2], [3, 1], [4, 3, 1]] * 4 + [
        [4],
        [4, 0, 1],
        [4, None],
        [],
    ]
    models = [
        (
            model_id,
            [1, 1, 2, 1, 3][model_id % 5],
            timestamp_at_hour(model_id % 4 * 24),
            topology,
        )
        for model_id, topology in enumerate(topologies)
    ]
    weights = {
        (model_id, layer, src, dst): float(rng.normal())
        for model_id, topology in enumerate(topologies[:23])
        for layer, (fan_in, width) in enumerate(pairwise(topology), 1)
        for src in range(fan_in + 1)
        for dst in range(width)
    }
    del weights[18, 1, 0, 0], weights[19, 1, 0, 0]
    weights |= {(20, 1, 0, 0): None, (21, 1, 4, 1): nan, (15, 1, 0, 0): -inf}
    out_of_range_keys = [
        (19, 1, 5, 0),
        (17, 0, 0, 0),
        (17, 3, 0, 0),
        (17, -(2**31), 0, 0),
        (16, 1, -1, 0),
        (16, 1, 0, 1),
    ]
    weights |= dict.fromkeys([*out_of_range_keys, (25, 2, 0, 0), (99, 1, 0, 0)], 0.5)
    rows = [(*key, weight) for key, weight in weights.items()]
    return models, rows[::-1] + [rows[7]] * 150


def _make_embeddings(rng):
    vectors = [rng.normal(size=64).tolist() for _ in range(20)] + make_invalid_vectors(
        [0.5] * 64
    )
    return [
        (vec_id, vector, [None, 10, -1, *range(10)][vec_id % 13])
        for vec_id, vector in enumerate(vectors)
    ]
