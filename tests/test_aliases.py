"""Suggested aliases equal a plain walk over all names."""

from __future__ import annotations

import random

from ledgerline.operators.aliases import compared_form, suggest_aliases


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(names: dict[str, int], official: set[str]) -> set[tuple]:
    kept, rows = [], set()
    for name in sorted(names, key=lambda n: (n not in official, -names[n], n)):
        form = compared_form(name)
        if not form:
            continue
        alike = (k for k in kept if 5 * _distance(compared_form(k), form) <= max(len(form), len(compared_form(k))))
        found = None if name in official else next(alike, None)
        if found is None:
            kept.append(name)
        else:
            rows.add((name, found, names[name], _distance(compared_form(found), form)))
    return rows


def _suggested(spark, names: dict[str, int], official: set[str]) -> set[tuple]:
    aliases = spark.createDataFrame([("x", o) for o in official], "alias string, nome_oficial string")
    found = suggest_aliases(spark.createDataFrame(list(names.items()), "name string, name_rows long"), aliases)
    assert found.columns == ["alias", "nome_oficial", "alias_rows", "distance"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_misspellings_made_by_random_edits(spark):
    dice = random.Random(7)
    names = {}
    for stem in ("Banco Capivara", "Financeira Jaçanã do Norte", "Ita", "Cooperativa São-Tomé", "Banco Capivari Sul"):
        for _ in range(30):
            text = list(stem)
            for _ in range(dice.randrange(5)):
                at = dice.randrange(len(text))
                text[at : at + dice.randrange(2)] = dice.choice(["", "a", "z", " ", "é", "B"])
            names["".join(text)] = dice.randrange(1, 6)
    official = {"Banco Capivara", "Banco Capivari Sul", "Never Seen"}
    names |= dict.fromkeys(official - {"Never Seen"}, 1)
    expected = _plain(names, official)
    assert len(expected) > 40
    assert _suggested(spark, names, official) == expected


def test_chains_and_names_without_letters(spark):
    # Each is alike to the next only; the second is an alias, so the third stays.
    names = {"abcde": 9, "abcdx": 8, "abcyx": 7, "abzyx": 6, "--": 5, "ABÇDE": 1}
    assert _suggested(spark, names, set()) == {("abcdx", "abcde", 8, 1), ("abzyx", "abcyx", 6, 1), ("ABÇDE", "abcde", 1, 0)}
    assert _suggested(spark, {"--": 1}, set()) == set()
