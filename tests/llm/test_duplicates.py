"""Near duplicates, repeated text and repeated lines against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from vitrine.llm import near_duplicates
from vitrine.llm.components import connected_components
from vitrine.llm.near_duplicates import near_duplicate_components, rare_shingles, shingle_sets
from vitrine.llm.repeated_lines import chunks, without_repeated_lines
from vitrine.llm.repeated_text import without_repeated_text


def made_up_corpus(seed: int = 5) -> list[tuple[int, str | None]]:
    """Random words with families of edited copies, exact copies and odd rows."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows: list[tuple[int, str | None]] = []
    for family in range(12):
        base = [pick.choice(words) for _ in range(pick.choice([5, 60, 150]))]
        for copy in range(pick.choice([1, 3, 12])):
            text = list(base)
            for _ in range(pick.randrange(0, 1 + len(base) // 12)):
                text[pick.randrange(len(text))] = pick.choice(words)
            rows.append((pick.randrange(10**6), " ".join(text) + ("\n" if copy % 2 else "")))
    return [*rows, (-3, None), (-2, ""), (-1, " \n\t"), (10**7, "One"), (10**7 + 1, "one"), (10**7 + 2, "é" * 300)]


def brute_components(rows: list[tuple[int, str | None]], n: int) -> dict[int, int]:
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} - {()}
    group = {i: i for i in sets}
    for _ in range(len(rows)):
        moved = False
        for a in sets:
            for b in sets:
                if group[a] > group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a], moved = group[b], True
        if not moved:
            break
    return group


@pytest.mark.parametrize("words", [2, 5])
def test_components_match_brute_force(corpus, words):
    rows = made_up_corpus()
    found = {r["doc_id"]: r for r in near_duplicate_components(corpus(rows), words).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == brute_components(rows, words)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def templated_pages(n: int, own: int = 24, shared: int = 100) -> list[tuple[int, str]]:
    """Made-up pages that share a template and, in every tenth page, the text of the page before."""
    pick = random.Random(n)
    template = " ".join(f"t{i}" for i in range(shared))
    rows: list[tuple[int, str]] = []
    for i in range(n):
        text = [f"w{pick.randrange(5000)}" for _ in range(own)]
        if i % 10 == 9:
            text = [*rows[-1][1].split()[shared:-1], "changed"]
        rows.append((i, f"{template} {' '.join(text)}"))
    return rows


@pytest.mark.parametrize("words", [2, 5])
def test_pages_of_one_template_match_brute_force(corpus, words):
    rows = [*templated_pages(150), (1000, " ".join(f"t{i}" for i in range(60)))]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_components(corpus(rows), words).collect()}
    assert found == brute_components(rows, words)
    assert 100 < len(set(found.values())) < 150


def test_pages_of_one_template_meet_only_on_rare_shingles(corpus):
    rows = templated_pages(300)
    found = rare_shingles(corpus(rows), 5, 0.8).where("leads").groupBy("shingle").count().collect()
    assert found and max(r["count"] for r in found) <= 3


def test_few_pages_of_one_template_are_not_compared_in_pairs(corpus, monkeypatch):
    meet, visits = near_duplicates.visits_between_groups, []

    def counted(*args):
        found = meet(*args)
        visits.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "visits_between_groups", counted)
    rows = templated_pages(30, own=16)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_components(corpus(rows)).collect()}
    assert found == brute_components(rows, 5)
    assert visits[0] <= len(rows)


def test_similar_sets_share_a_leading_rare_shingle(corpus):
    rows = made_up_corpus(8)
    marks: dict[int, dict[int, bool]] = {}
    for r in rare_shingles(corpus(rows), 2, 0.8).collect():
        marks.setdefault(r["doc_id"], {})[r["shingle"]] = r["leads"]
    sets = {i: set(s.tolist()) for (i, _), s in zip(rows, shingle_sets(pa.array([t for _, t in rows]), 2), strict=True)}
    alike = [(a, b) for a in sets for b in sets if a != b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    assert len(alike) > 20
    for a, b in alike:
        small, large = sorted((a, b), key=lambda i: len(sets[i]))
        assert any(leads and x in marks[large] for x, leads in marks[small].items())


def test_repeated_and_missing_ids_share_or_lack_a_component(corpus):
    text = "a b c d e f g h"
    found = near_duplicate_components(corpus([(4, text), (4, text), (None, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False)]


def test_near_duplicates_of_an_empty_table(corpus):
    assert near_duplicate_components(corpus([])).collect() == []


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40), (50, 49), (49, 48), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30, 48: 48, 49: 48, 50: 48}


def brute_kept(rows: list[tuple[int, str | None]], span: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - span + 1):
            if data[p : p + span] in seen:
                gone.update(range(p, p + span))
            seen.add(data[p : p + span])
        kept[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    return kept


def test_repeated_text_matches_brute_force(corpus):
    rows = [*made_up_corpus(), (-9, "abcdefg" * 40), (-8, "x" * 99), (-7, "x" * 100), (-6, "x" * 101)]
    found = without_repeated_text(corpus(rows)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == brute_kept(rows, 100)
    for r in found:
        assert r["n_bytes"] - sum(s["end"] - s["start"] for s in r["spans"]) == len(r["kept"])
        assert all(a["end"] < b["start"] for a, b in zip(r["spans"], r["spans"][1:]))


def test_repeated_rows_and_rows_without_id_keep_their_text(corpus):
    text = " ".join(map(str, range(100)))
    found = without_repeated_text(corpus([(4, text), (4, text), (None, text)])).collect()
    assert [bytes(r["kept"]).decode() for r in found] == [text] * 3
    assert without_repeated_text(corpus([])).collect() == []


def test_chunks_join_to_the_text_and_resist_shifts():
    lines = [f"line {i * i}" for i in range(60)]
    text, shifted = "\n".join(lines), "\n".join(["new", *lines])
    assert "\n".join(c for _, c in chunks(text)) == text
    assert len({c for _, c in chunks(text)} & {c for _, c in chunks(shifted)}) >= len(chunks(text)) - 2


def test_repeated_lines_match_brute_force(corpus):
    passage = "\n".join(f"shared line {i}" for i in range(12))
    rows = [(i, f"own {i}\n{passage}\nend {i}") for i in range(5)] + [(9, None), (10, ""), (11, "\n\n\n"), (12, "single")]
    seen, want = set(), {}
    for i, text in rows:
        parts = chunks(text or "")
        fresh = [c for n, c in parts if n < 2 or not c.strip() or c not in seen]
        seen.update(c for _, c in parts)
        want[i] = "\n".join(fresh)
    found = {r["doc_id"]: r for r in without_repeated_lines(corpus(rows)).collect()}
    assert {i: r["text"] for i, r in found.items()} == want
    assert found[0]["n_removed"] == 0 and found[3]["n_removed"] > 4
    twice = without_repeated_lines(corpus([(1, passage), (1, passage), (None, passage)])).collect()
    assert [r["text"] for r in twice] == [passage] * 3
    assert without_repeated_lines(corpus([])).collect() == []


def test_long_lines_and_whole_copies_are_removed(corpus):
    long, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, f"first\n{long}\nnext"), (2, f"second\n{long}\nelse"), (3, long), (4, f"Title\n\n{other}\n\nThe end"), (5, f"Title\n\n{other}\n\nThe end"), (6, "next")]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_lines(corpus(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("second\nelse", 1), 3: ("", 1), 4: (rows[3][1], 0), 5: ("", 5), 6: ("next", 0)}
