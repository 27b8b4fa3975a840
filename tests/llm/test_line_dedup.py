import random
from os.path import commonprefix

import pytest

from signalmill.llm import line_dedup, queries
from signalmill.llm.line_dedup import remove_repeated_lines
from signalmill.sources.tables import table_path
from tests.comparing import assert_rows
from tests.llm.corpora import documents, generate_text, create_dirty_documents


def is_within_edit_distance(left, right, max_edits):
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(texts, max_edits):
    seen_lines = set()
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip(" \t\r\x0b\x0c"):
                if any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                ):
                    removed.append(line_no)
                seen_lines.add(line)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(lines), removed


def add_typos(line, rng):
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits, longest", [(0, 50), (1, 700), (2, 70)])
def test_line_dedup_matches_brute_force(spark, edits, longest):
    rng = random.Random(edits)
    base_lines = [
        generate_text(size, 200)[:size]
        for size in (1, 2, 5, 15, 16, 17, 18, 33, 36, 37, 38, longest)
    ]
    noisy_texts = [
        "\n".join(add_typos(rng.choice(base_lines), rng) for _ in range(8))
        for _ in range(60)
    ]
    edge_cases = [
        "ab\nba",
        "\n\n \n\t\n \n",
        None,
        "",
        "hot line\n" * 200,
        "windows line\r\nwindows line",
    ]
    texts = dict(zip(rng.sample(range(-99, 99), 66), [*edge_cases, *noisy_texts]))
    assert_rows(
        remove_repeated_lines(create_dirty_documents(spark, texts), edits),
        brute_force_line_dedup(texts, edits),
    )


def test_query_also_removes_long_lines_differing_by_one_word(spark, tmp_path):
    def is_near_duplicate(left, right):
        words = left.split(), right.split()
        return is_within_edit_distance(left, right, 1) or (
            min(map(len, words)) >= 8 and is_within_edit_distance(*words, 1)
        )

    rng, lines = random.Random(0), []
    for size in [3, 7, 8, 9, 10, 16, 17, 33, 600] * 20:
        words = generate_text(size, size).split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], ["other"], ["éloigné"], ["a"]]
            )
        lines.append(rng.choice([" ", " ", " \t"]).join(words))
    documents(spark, enumerate(lines)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    is_removed = [
        any(is_near_duplicate(line, other) for other in lines[:i])
        for i, line in enumerate(lines)
    ]
    expected = [
        (i, 1, int(is_removed[i]), "" if is_removed[i] else line)
        for i, line in enumerate(lines)
    ]
    assert_rows(queries.line_dedup(spark, str(tmp_path)), expected)


def test_salted_group_of_similar_lines_keeps_only_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TASK_LINES", 50)
    texts = {
        i: f"page {chr(0x4E00 + i)} of many\n{generate_text(i, 3)}" for i in range(300)
    }
    assert_rows(
        remove_repeated_lines(documents(spark, texts.items())),
        brute_force_line_dedup(texts, 1),
    )


def test_very_long_lines_are_compared_in_full(spark):
    line = generate_text("long", 100_000)
    texts = {1: line, 2: f"{line[:400_000]}!{line[400_000:]}", 3: f"?{line[1:-1]}?"}
    removed = remove_repeated_lines(documents(spark, texts.items())).select(
        "doc_id", "removed_lines"
    )
    assert_rows(removed, [(1, []), (2, [0]), (3, [])])


def test_empty_input(spark):
    assert_rows(remove_repeated_lines(documents(spark, [])), [])
