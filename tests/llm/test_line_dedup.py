from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import lit

from layerloom.llm import frames, line_dedup
from layerloom.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    line_buckets,
    find_line_components,
)
from tests.llm.corpora import (
    find_connected_components,
    make_dataframe,
    preserves_extra_columns,
    make_edge_case_documents,
    make_random_text,
    split_words,
)


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def reference_components(lines):
    shingle_sets = {line: shingles(line) for line in lines}
    similar_pairs = (
        pair
        for pair in combinations(shingle_sets, 2)
        if is_jaccard_similar(*map(shingle_sets.get, pair))
    )
    return find_connected_components(shingle_sets, similar_pairs)


def is_jaccard_similar(left, right):
    intersection_size = len(left & right)
    return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)


def edit_words(line, seed, positions):
    words = line.split()
    for position in positions:
        words[position] = make_random_text(f"{seed} {position}", 1)
    return " ".join(words)


def reference_dedup(rows):
    docs = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    components = reference_components(
        line
        for _, text in docs
        for line in (text or "").split("\n")
        if split_words(line)
    )
    seen, results = set(), {}
    for doc_id, text in docs:
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            if line not in seen:
                retained_lines.append(line)
                seen |= components.get(line, set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def test_keeps_first_line_of_each_component(spark, natively):
    base = make_random_text("base", 60)
    emoji_line = "".join(chr(0x1F600 + i) for i in range(60))
    rows = [
        (
            i,
            f"menu\n{make_random_text(i, 20)}\n\n{edit_words(base, 'drift', range(4 * i))}\nmenu\n",
        )
        for i in range(12)
    ]
    rows += [
        (20, f"{emoji_line}\n{emoji_line}!\nmenus"),
        (21, "menu"),
        (None, f"{base}\nnew"),
        *make_edge_case_documents(),
    ]
    actual = natively(dedup_lines(make_dataframe(spark, rows)))
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in actual
    ) == Counter(reference_dedup(rows))
    assert preserves_extra_columns(actual, but=["n_lines"])
    texts = {row.doc_id: row.text for row in actual}
    assert (texts[11], texts[20], texts[21]) == (
        f"{make_random_text(11, 20)}\n\n",
        f"{emoji_line}\nmenus",
        "",
    )


def test_hot_bucket_with_many_components_matches_brute_force(spark, monkeypatch):
    lines = [
        edit_words(make_random_text(i % 4, 50), i, range(i % 5, 50, 50 // (1 + i % 3)))
        for i in range(90)
    ]
    monkeypatch.setattr(
        line_dedup,
        "line_buckets",
        lambda df, _: df.select("line_id", lit(7).alias("bucket")),
    )
    lines_df = spark.createDataFrame(enumerate(lines), "line_id long, line string")
    roots = dict(
        find_line_components(lines_df, LineMatchConfig(tile_rows=16)).collect()
    )
    components = reference_components(lines)
    assert [roots.get(i, i) for i in range(90)] == [
        min(map(lines.index, components[line])) for line in lines
    ]
    assert 20 < len(roots) < 80


def test_lsh_banding_finds_pairs_at_threshold_and_separates_unrelated_lines(spark):
    lines = []
    for pair_id in range(600):
        n_shingles = 5 * (2 + pair_id % 60)
        line = make_random_text(pair_id, 100)[: n_shingles + 7]
        lines += line, line[: n_shingles * 4 // 5 + 7]
    buckets = defaultdict(set)
    lines_df = spark.createDataFrame(enumerate(lines), "line_id long, line string")
    for line_id, bucket in line_buckets(lines_df, LineMatchConfig()).collect():
        buckets[bucket].add(line_id)
    collisions = {
        frozenset(members) for members in buckets.values() if len(members) > 1
    }
    assert (
        all(len({line_id // 2 for line_id in members}) == 1 for members in collisions)
        and len(collisions) >= 0.97 * 600
    )


def test_rewrite_does_not_explode_corpus_again(spark, capsys):
    deduplicated_df = dedup_lines(
        make_dataframe(spark, [(1, "menu\nfirst"), (2, "second\nmenu")])
    )
    deduplicated_df.explain()
    assert "posexplode" not in capsys.readouterr().out
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "menu\nfirst"),
        (2, "second"),
    ]


def test_singleton_buckets_and_duplicate_lines_are_not_materialized(spark, monkeypatch):
    materialize, staged_dfs = frames.stored, []

    def materialize_spy(*args):
        staged_dfs.append(materialize(*args))
        return staged_dfs[-1]

    monkeypatch.setattr(frames, "stored", materialize_spy)
    rows = [(i, f"menu\n{make_random_text(i, 20)}\nmenu") for i in range(30)]
    deduplicated_df = dedup_lines(make_dataframe(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert sorted(deduplicated_df.collect()) == reference_dedup(rows)
    assert max(df.count() for df in staged_dfs) == 31
    assert sum("difference" in df.columns for df in staged_dfs) == 1


def test_detects_hot_buckets_and_keeps_near_duplicates_connected(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CROWD_SAMPLING", 2)
    lines = [edit_words(make_random_text("base", 60), i, [i]) for i in range(60)] + [
        make_random_text(i, 60) for i in range(20)
    ]
    lines_df = spark.createDataFrame(enumerate(lines), "line_id long, line string")
    assert (
        line_dedup._find_hot_buckets(lines_df, LineMatchConfig()).count()
        == LineMatchConfig().bands
    )
    assert dict(
        find_line_components(lines_df, LineMatchConfig()).collect()
    ) == dict.fromkeys(range(1, 60), 0)


def test_empty_input(spark):
    assert dedup_lines(make_dataframe(spark, [])).collect() == []
