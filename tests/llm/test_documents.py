"""Text operators against plain Python on small documents, odd ones included.

All texts, secrets and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm import decontamination, entropy_coding, secrets, token_counts, token_files, toxicity
from churnkit.llm.decontamination import find_contamination, without_contamination
from churnkit.llm.line_quality import judge_lines, keep_content, train_line_model
from churnkit.llm.mixing import mix, mix_documents
from churnkit.llm.near_duplicates import near_duplicates, one_of_each_group
from churnkit.llm.storage import new_folder, place_in_files, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string"
WORDS = [a + b for a in "ka lo mi ne pu ra so ti".split() for b in "ba dé fo gu hi jo".split()]


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", "ONE two", "é ü x", "x" * 5000, "a " * 3000, "<|endoftext|> B\0c d"]
    texts += [sentence(draw, draw.randint(60, 120)) for _ in range(30)]
    copies = [t.split() for t in texts[10:16]]
    for words in copies:
        words[5] = "changed"
    texts += [" ".join(w) for w in copies] + [texts[11].upper(), texts[12], texts[12]]
    texts.append(sentence(draw, 40_000))
    return [(3 * i + 1, t, None, [None, "b", "a", ""][i % 4], None, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[doc] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {d: d for d in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}
    assert near_duplicates(nothing).count() == 0
    assert one_of_each_group(docs).columns == docs.columns


def test_a_large_group_of_near_copies_stays_together(spark):
    draw = random.Random(5)
    base = sentence(draw, 300).split()
    rows = []
    for i in range(700):
        words = list(base)
        words[draw.randrange(300)] = f"w{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert found.select("component_id").distinct().collect() == [(0,)]


def test_links_inside_a_large_templated_family_are_found(spark):
    draw = random.Random(6)
    template, texts = sentence(draw, 77).split(), []
    for i in range(2000):
        own = [f"w{i}x{k}" for k in range(25)]
        texts.append(template + own)
        if i % 5 == 0:
            texts.append(template + [w + "new" if k in (5, 15, 24) else w for k, w in enumerate(own)])
    sets = [{tuple(t[i:i + 3]) for i in range(len(t) - 2)} for t in texts]
    seen = Counter(s for own in sets for s in own)
    place = {s: i for i, s in enumerate(s for s, n in seen.items() if n > 1)}
    member = np.zeros((len(sets), len(place)), np.float32)
    for i, own in enumerate(sets):
        member[i, [place[s] for s in own if s in place]] = 1
    common, sizes = member @ member.T, np.array([len(s) for s in sets])
    linked = 100 * common >= 85 * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(linked, True)
    assert linked.sum() == len(sets) + 2 * 400
    found = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), words=3, percent=85)
    assert {r.id: r.component_id for r in found.collect()} == dict(enumerate(linked.argmax(axis=1).tolist()))


@pytest.mark.parametrize("size", [3_000_000, 60])
def test_contamination_equals_a_window_by_window_search(spark, docs, rows, nothing, size, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON", size)  # the smaller one takes several automata
    passage = " ".join(rows[20][1].split()[7:25])
    items = [(1, passage.upper()), (2, "one, TWO!"), (3, None), (4, "..."), (None, "changed"), (1, passage)]
    found = find_contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    runs: dict[tuple[str, ...], set[str]] = {}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in items:
        words = pattern.findall(fold(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            runs.setdefault(tuple(words[i:i + 10]), set()).update({str(item)} if item else ())
    expected = {}
    for doc, text, *_ in rows:
        words, hit, which = pattern.findall(fold(text)), set(), set()
        for n in {len(r) for r in runs}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in runs:
                    hit |= set(range(i, i + n))
                    which |= runs[tuple(words[i:i + n])]
        expected[doc] = (len(words), len(hit), sorted(which))
    got = {r.doc_id: r for r in found.collect()}
    assert {d: (r.n_words, r.n_hit, r["items"]) for d, r in got.items()} == expected
    text = rows[20][1]
    assert any(text[s.start:s.end] == passage for s in got[rows[20][0]].spans)
    clean = without_contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {d for d, e in expected.items() if not e[1]}
    assert find_contamination(nothing, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_contamination_of_rows_with_null_or_repeated_ids(spark, monkeypatch):
    texts = [(None, "one two three"), (None, "none"), (1, "four five six"), (1, "one two three four five six"), (1, None)]
    docs, items = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, "one two three"), (8, "four five six")], "item_id int, text string")
    expected = [(None, 3, 3, ["7"], [(0, 13)]), (None, 1, 0, [], []), (1, 3, 3, ["8"], [(0, 13)]), (1, 6, 6, ["7", "8"], [(0, 27)]), (1, 0, 0, [], [])]
    for size in (3_000_000, 20):
        monkeypatch.setattr(decontamination, "AUTOMATON", size)
        found = [(r.doc_id, r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in find_contamination(docs, items).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_mix_meets_targets_and_takes_no_document_more_than_twice(docs, rows, nothing):
    found = {r.doc_id: r for r in mix_documents(docs, block=64).collect()}
    sizes = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows}
    assert {d: r["size"] for d, r in found.items()} == sizes
    assert all(r.taken <= 2 * r["size"] for r in found.values())
    total = Counter()
    for d, _, _, source, *_ in rows:
        total[source] += found[d].taken
    targets = {source: found[d].target for d, _, _, source, *_ in rows}
    assert all(abs(total[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert {r.doc_id: r for r in mix_documents(docs.repartition(5), block=64).collect()} == found
    assert mix(docs).columns == docs.columns and mix_documents(nothing).count() == 0


def test_token_files_hold_the_mix_in_the_order_of_its_schedule(spark):
    draw = random.Random(10)
    rows = [(i, sentence(draw, draw.randint(300, 900)), "abc"[i % 3], "kept", "kept") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, slot string").repartition(4)
    path, definition = new_folder(spark, "tokens"), token_files.tokenizer_definition("word_bpe_49k.json")
    mixed = stored(mix(docs), "mix")
    assert mixed.columns == docs.columns
    token_files.write_tokens(mixed, path, definition, place=place_in_files())
    order = [r.doc_id for r in token_files.read_tokens(spark, path).orderBy("start").collect()]
    plan = {r.doc_id: r for r in mix_documents(docs).collect()}
    assert Counter(order) == {d: r.copies for d, r in plan.items() if r.copies}
    first = [plan[d].slot for d in dict.fromkeys(order)]
    assert sum(a <= b + 1 for a, b in zip(first, first[1:], strict=False)) > 0.9 * len(first)
    # The rarest source has an eighth of the slots or more, so any 16 slots, of about seven documents each, hold it.
    assert all(len({"abc"[d % 3] for d in order[i:i + 120]}) == 3 for i in range(0, len(order) - 120, 10))


def test_rows_with_null_or_repeated_ids_are_documents_too(spark):
    draw = random.Random(8)
    texts = [sentence(draw, 50) for _ in range(4)]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (5, texts[2], "a"), (5, texts[2], "a"), (5, texts[3], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.text for r in one_of_each_group(docs).collect()) == sorted(texts)
    found = mix_documents(docs, block=64).collect()
    assert len(found) == 5 and all(r.taken <= 2 * r["size"] for r in found) and sum(r.taken for r in found) == 375
    mixed = Counter(r.text for r in mix(docs).collect())
    assert set(mixed) == set(texts) and sum(mixed.values()) <= 10


def test_secrets_are_found_once_per_content(spark, nothing):
    key = "AKIA" + "Q7" * 8
    texts = [f"é password = 'hunter2hunter2' {key}", f"é password = 'hunter2hunter2' {key}", None, "", "token: short", "ab" * 20 + " api_key:" + "z" * 9 + "\n" + "0" * 31]
    versions = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = secrets.new_ledger(spark)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.scan_versions(versions, ledger).collect()}
    assert found[0] == found[1] == [("assign", 2, 28), ("access", 30, 50)]
    assert found[2] == found[3] == found[4] == []
    assert found[5] == [("hex", 0, 40), ("assign", 41, 58)]
    assert spark.read.parquet(f"{ledger}/scanned").count() == 4
    more = versions.withColumn("doc_id", F.col("doc_id") + 10).union(spark.createDataFrame([(9, "new")], "doc_id long, text string"))
    assert {r.doc_id: len(r.secrets) for r in secrets.scan_versions(more, ledger).collect()}[10] == 2
    assert spark.read.parquet(f"{ledger}/scanned").count() == 5
    assert secrets.scan_versions(nothing, ledger).count() == 0


def test_access_keys_count_from_sixteen_characters_on(spark):
    # Made-up keys.
    texts = [(str(n), "key " + "AKIA" + "Q" * (n - 4)) for n in (15, 16, 19, 20)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "blob string, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(str(n), "access", 4, 4 + n) for n in (16, 19, 20)]


def test_secrets_of_repeated_versions_and_of_null_ids(spark):
    # Made-up secrets.
    first, second = "a token: abcdefgh1 and token: abcdefgh2", "b token: abcdefgh3"
    versions = spark.createDataFrame([(1, first), (1, first), (None, second), (None, second)], "doc_id long, text string")
    ledger = secrets.new_ledger(spark)
    spans = {1: [(2, 18), (23, 39)], None: [(2, 18)], 7: [(2, 18)]}
    for table in (versions, spark.createDataFrame([(7, second)], versions.schema)):
        found = secrets.scan_versions(table, ledger).collect()
        assert len(found) == table.count()
        assert all([(s.start, s.end) for s in r.secrets] == spans[r.doc_id] for r in found)


def test_decoded_tokens_are_not_shuffled(spark):
    path = new_folder(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([(2, "two words"), (1, None)], "doc_id long, text string"), path, token_files.tokenizer_definition("word_bpe_49k.json"))
    read = token_files.read_tokens(spark, path)
    assert [(r.doc_id, r.start, len(r.tokens)) for r in read.orderBy("start").collect()] == [(1, 0, 4), (2, 1, 4 * read.where("doc_id = 2").first().n_tokens)]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stored_texts_are_packed_tightly(spark):
    files = stored(spark.range(100).select(F.col("id").cast("string").alias("text")), "texts").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") or f.endswith(".zst.parquet") for f in files)


def test_entropy_coding_round_trip():
    draw = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 5000, 200_000):
        ids = (draw.zipf(1.4, n) % 50_000).astype(np.uint32)
        table = entropy_coding.frequency_table(ids)
        block = entropy_coding.encode_block(ids, table)
        for first in {0, n // 3, max(0, n - 1)}:
            assert (entropy_coding.decode_block(block, table, first) == ids[first:]).all()


def test_token_files_return_what_the_tokenizer_gives(spark, docs, rows, nothing):
    definition = token_files.tokenizer_definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    path = new_folder(spark, "tokens")
    token_files.write_tokens(docs, path, definition)
    start = 0
    for row, (doc, text, *_) in zip(token_files.read_tokens(spark, path).orderBy("doc_id").collect(), rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)
    assert token_files.tokenize(nothing, definition).count() == 0


@pytest.mark.parametrize("text", ["\u00a0", "\u3000 \u2028 \x85"])
def test_words_without_tokens_leave_only_the_end_token(spark, text):
    definition = token_files.tokenizer_definition("word_bpe_49k.json")
    found = token_files.tokenize(spark.createDataFrame([(1, text)], "doc_id long, text string"), definition).collect()
    assert [(r.doc_id, r.n_tokens) for r in found] == [(1, 1)]


def test_greedy_piece_counts(monkeypatch):
    pieces = {(97,), (97, 98), (97, 98, 99, 100), (98,), (99,), (99, token_counts.END), (token_counts.END,), (100, 100)}
    automaton = token_counts.build_automaton(sorted(pieces))

    def greedy(word: bytes) -> int:
        text, n = (*word, token_counts.END), 0
        while text:
            size = next((k for k in range(len(text), 0, -1) if text[:k] in pieces), 0)
            if not size:
                return 1
            text, n = text[size:], n + 1
        return n

    draw = random.Random(2)
    words = [bytes(draw.choices(b"abcd", k=draw.randint(1, 12))) for _ in range(500)]
    for steps in (2000, 9, 0):  # after fewer steps, the last words are finished one by one
        monkeypatch.setattr(token_counts, "LONG", steps)
        assert token_counts.piece_counts(words, automaton).tolist() == [greedy(w) for w in words]
        assert token_counts.piece_counts(words[:50], automaton).tolist() == [greedy(w) for w in words[:50]]
    long = b"ab" * 1_000_000
    assert token_counts.piece_counts([long, b"a"], automaton).tolist() == [1_000_001, 2]


def test_quality_counts_and_verdicts(spark, docs, nothing):
    draw = random.Random(1)
    good = [(i, "\n".join(sentence(draw, 12) + "." for _ in range(8)), 1) for i in range(60)]
    bad = [(i, "\n".join(" ".join(w + "$$$" for w in draw.choices(WORDS, k=12)) for _ in range(8)), 0) for i in range(60, 120)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = train_line_model(table.select("doc_id", "text"), table.where("doc_id % 2 = 0").select("doc_id", "quality"))
    held = judge_lines(table.select("doc_id", "text"), model).join(table, "doc_id").where("doc_id % 2 = 1")
    assert held.where("kept = (quality = 1)").count() == 60
    assert keep_content(docs, model).columns == docs.columns
    assert train_line_model(docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    row = judge_lines(spark.createDataFrame([(1, "é b c\né b c\n\n#")], "doc_id long, text string"), None).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.kept) == (7, 7, 1, 1, 6, False)
    assert judge_lines(nothing, model).count() == 0


def test_base_counts_equal_plain_python(docs, rows):
    def counts(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    found = judge_lines(docs, None).drop("content_share", "kept", "boilerplate").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {d: counts(t or "") for d, t, *_ in rows}


def test_boilerplate_around_and_inside_a_good_text_is_marked(spark):
    draw = random.Random(9)
    prose = [[sentence(draw, draw.randint(8, 30)).capitalize() + "." for _ in range(draw.randint(4, 12))] for _ in range(200)]
    junk = [[" ".join(w + "$$$" for w in draw.choices(WORDS, k=12)) for _ in range(8)] for _ in range(60)]
    texts = [(i, "\n".join(t), int(i < 160)) for i, t in enumerate(prose[:160] + junk)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = train_line_model(table, table)
    assert model.follows[0, 0] > model.follows[0, 1] and model.follows[1, 1] > model.follows[1, 0]
    pages = [["Home | Shop | About us | Contact", "", *t, junk[i][0], *t[::-1], "Copyright 2024 Some Shop. All rights reserved.", "Privacy policy | Terms of use"] for i, t in enumerate(prose[160:])]
    found = judge_lines(spark.createDataFrame([(i, "\n".join(p)) for i, p in enumerate(pages)], "doc_id long, text string"), model).collect()
    right = sum(r.boilerplate == [0, 2 + len(prose[160 + r.doc_id]), len(pages[r.doc_id]) - 2, len(pages[r.doc_id]) - 1] for r in found)
    assert right >= 38 and all(r.content_share > 0.5 for r in found)


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    draw = random.Random(4)
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        words = sentence(draw, 60).split() + draw.sample(["vilething", "nastyword", "badinsult", "uglyslur"], 2) * toxic
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table, F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    scored = toxicity.score_toxicity(table, model).join(table, "doc_id").where("crc32(cast(doc_id as string)) % 4 = 2").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == r.toxic for r in scored) >= 0.97 * len(scored)
    confirmed = table.where("toxic = 1").select("doc_id", "toxic")
    alike = toxicity.train_toxicity(table, confirmed, F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    assert alike.bias == model.bias and (alike.weights == model.weights).all()
    assert all(0 <= r.score < toxicity.THRESHOLD for r in toxicity.score_toxicity(docs.where("text is null or text = ''"), model).collect())
    assert toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True)) is None
    assert toxicity.score_toxicity(nothing, None).count() == 0


@pytest.mark.parametrize("share", [0.02, 0.1, 0.2])
def test_the_share_of_toxic_text_is_estimated_without_clean_labels(share):
    draw = np.random.default_rng(7)

    def words(toxic: bool) -> np.ndarray:
        return np.unique(np.concatenate([draw.integers(100, 2000, 60), draw.integers(0, 8, 4) if toxic else draw.integers(100, 2000, 4)]))

    toxic, unlabelled = [words(True) for _ in range(400)], [words(i < 4000 * share) for i in draw.permutation(4000)]
    assert toxicity.estimate_prior(toxic, unlabelled) == pytest.approx(share, rel=0.15, abs=0.01)
    assert toxicity.estimate_prior(toxic[:1], unlabelled) == toxicity.estimate_prior(unlabelled[:50], unlabelled) == toxicity.MOST


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    import corpus_pipeline

    tables = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
    out = corpus_pipeline.run(spark, tables)
    last = out.orderBy(F.desc("start")).first()
    assert last.start + last.n_tokens == out.agg(F.sum("n_tokens")).first()[0]
