import re

from reelstats.llm.licenses import NOTICES, RESTRICTIONS, evaluate, stated_licenses
from reelstats.llm.queries import PLAIN_NOTICES, document_licenses
from tests.conftest import tables_folder
from tests.llm.documents import ODD_TEXTS, frame, words


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(text, phrase):
    found, wanted = plain_words(text), phrase.split()
    return [i for i in range(len(found)) if found[i : i + len(wanted)] == wanted]


def test_notices_match_a_search_at_every_word(spark):
    texts = ODD_TEXTS | {
        1: "Under the MIT License. under_the MIT license, under the mit licenses",
        2: f"{words(1, 500)} CC-BY-NC cc by nc by nc {words(2, 500)} Apache License, Version 2.0",
        3: "GNU General Public License " * 300,
        4: "under the mit",
        5: "license",
    }
    for row in stated_licenses(frame(spark, texts)).collect():
        assert row.n_words == len(plain_words(texts[row.id]))
        assert sorted((n.phrase, n.word) for n in row.notices) == sorted((p, i) for p in NOTICES for i in places(texts[row.id], p))


def test_expressions_follow_operator_precedence():
    def value(written):
        return evaluate(re.findall(r"[()]|[^\s()]+", written.lower()))

    mit, gpl, bsd, apache = (RESTRICTIONS[k] for k in ("mit", "gpl", "bsd", "apache-2"))
    assert value("MIT") == ({"mit"}, mit)
    assert value("MIT OR GPL-2.0-only AND BSD-3-Clause") == ({"mit", "gpl", "bsd"}, mit)
    assert value("(MIT OR GPL-2.0-only) AND BSD-3-Clause") == ({"mit", "gpl", "bsd"}, bsd)
    assert value("GPL-3.0-or-later AND Apache-2.0") == ({"gpl", "apache-2"}, gpl)
    assert value("GPL-2.0+ WITH Classpath-exception-2.0 OR GPL-3.0") == ({"gpl"}, 0.5)
    assert value("Apache-2.0 WITH LLVM-exception AND MIT") == ({"apache-2", "mit"}, apache)
    assert value("((MIT))") == value("((MIT") == value("MIT OR") == value("MIT AND (") == value("MIT WITH") == value("MIT ) x") == ({"mit"}, mit)
    assert value("") is value("see below") is value("( )") is value("OR MIT") is None


def test_tags_are_read_to_the_end_of_their_line(spark):
    texts = {
        1: "# SPDX-License-Identifier: (MIT OR Apache-2.0)\n AND GPL-3.0",
        2: '{"license": "CC-BY-NC-SA-4.0", "name": "x"}',
        3: "License-Expression: MIT and more; license = 'BSD-2-Clause'",
        4: "spdx license identifier MIT, license: see below, licence: MIT",
        5: "license:",
    }
    found = {r.id: ([e.licenses for e in r.expressions], r.restriction) for r in stated_licenses(frame(spark, texts)).collect()}
    assert found == {
        1: ([["apache-2", "mit"]], RESTRICTIONS["mit"]),
        2: ([["cc-by-nc-sa"]], RESTRICTIONS["cc-by-nc-sa"]),
        3: ([["mit"], ["bsd"]], RESTRICTIONS["bsd"]),
        4: ([], 0),
        5: ([], 0),
    }


def test_odd_rows_have_defined_results(spark):
    rows = [(None, "license: MIT"), (7, "license: MIT"), (7, "license: MIT"), (8, None)]
    found = stated_licenses(frame(spark, rows)).collect()
    assert sorted((r.id or 0, len(r.expressions)) for r in found) == [(0, 1), (7, 1), (7, 1), (8, 0)]
    assert stated_licenses(frame(spark, {})).count() == 0


def test_all_documents_against_plain_python(spark, data_dir):
    for name in ("sf0.001", "odd"):
        folder = tables_folder(data_dir, name)
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = document_licenses(spark, folder).collect()
        assert len(found) == len(texts) and any(r.n_base for r in found)
        for row in found:
            at = {p: places(texts[row.doc_id], p) for p in PLAIN_NOTICES}
            every = [i for starts in at.values() for i in starts]
            names = ",".join(sorted({NOTICES[p] for p, starts in at.items() if starts}))
            expected = (len(plain_words(texts[row.doc_id])), len(every), min(every, default=None), max(every, default=None), names)
            assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected
            assert set(filter(None, names.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
