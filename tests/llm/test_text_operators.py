"""The text operators on small rows, against plain brute-force versions and with odd input."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, places string, hi int"
WORDS = [f"word{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for these tests: copies, near copies, shared lines, empty, null and very long texts."""
    base = prose(1, 120)
    shared = prose(2, 60)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, near, None, "", "\n\n", "short text", f"{prose(3, 30)}\n{shared}\n{prose(4, 30)}",
             f"{prose(5, 30)}\n  {shared.upper()}\t\n{prose(6, 9)}", f"{shared}\n{shared}", prose(7, 30_000), "日本 ß 😀"]
    return [(i, text, "en", "clash", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_lines_stay_only_in_the_last_document(docs, no_docs, rows):
    from tallyspark.llm.line_dedup import drop_repeated_lines

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).select("doc.doc_id", "lines.text").collect()}
    for doc_id, text, *_ in rows:
        kept = [x for x in (text or "").split("\n") if not (
            len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and doc_id < max(holders[key(x)]))]
        assert (got[doc_id] or "") == "\n".join(kept)
    assert drop_repeated_lines(no_docs).count() == 0


def check_near_duplicates(docs, rows):
    """Compare the groups with the components of all pairs that are alike by their full sets."""
    from tallyspark.llm.near_dedup import near_duplicates

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == component
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["n_shingles"] == len(sets[r["doc_id"]])
               for r in got)
    return set(component.values())


def test_near_duplicates_match_exact_jaccard_components(docs, no_docs, rows):
    from tallyspark.llm.near_dedup import near_duplicates

    check_near_duplicates(docs, rows)
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicates_in_groups_of_many_blocks(spark, monkeypatch):
    """Each text changes one more word than the one before, so only neighbours link; one step changes two."""
    from tallyspark.llm import near_dedup

    monkeypatch.setattr(near_dedup, "SHORT_LIST", 3)
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    words, rows = prose(8, 120).split(), []
    for i in range(18):
        for place in [i] if i != 9 else [i, 18]:
            words[3 + 6 * place] = f"changed{place}"
        rows.append((i * 7 % 18, " ".join(words), "en", "clash", 1))
    assert len(check_near_duplicates(spark.createDataFrame(rows, DOCS), rows)) == 2


def test_short_texts_and_their_shortened_copies_are_near_duplicates(spark):
    from tallyspark.llm.near_dedup import near_duplicates

    texts = [prose(1000 + i, 9) for i in range(40)]
    rows = [(2 * i + n, text.rsplit(" ", n)[0]) for i, text in enumerate(texts) for n in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 80).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i, _ in rows}


@pytest.mark.parametrize("shared", [20_000, 1])
def test_repeated_text_matches_brute_force(docs, no_docs, rows, shared, monkeypatch):
    from tallyspark.llm import suffix_dedup

    monkeypatch.setattr(suffix_dedup, "SHARED", shared)
    counts, size = defaultdict(int), suffix_dedup.LENGTH
    data = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    for text in data.values():
        for i in range(len(text) - size + 1):
            counts[text[i:i + size]] += 1
    got = suffix_dedup.remove_repeated_text(docs).select("doc.doc_id", "removal.*").collect()
    for row in got:
        text, gone = data[row["doc_id"]], set()
        for i in range(len(text) - size + 1):
            if counts[text[i:i + size]] > 1:
                gone.update(range(i, i + size))
        assert bytes(row["kept"]) == bytes(x for i, x in enumerate(text) if i not in gone)
        assert (row["n_removed"], row["n_spans"]) == (len(gone), sum(i - 1 not in gone for i in gone))
    assert suffix_dedup.remove_repeated_text(no_docs).count() == 0


def test_bpe_round_trip_and_reference_ids(docs, no_docs, rows, monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    from tallyspark.llm import byte_bpe

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    signs = ["  ", " ", "\n", "\t", "a", "the", "é", "ß", "12", ".", "'s", "'", "\x1c", "日本", "😀", "aaaa", "\r\n"]
    mixed = ["".join(random.Random(seed).choices(signs, k=seed % 25)) for seed in range(2000)]
    mixed += ["".join(random.Random(seed).choices("abcdeinorst", k=2000)) for seed in range(20)]
    monkeypatch.setattr(byte_bpe, "TOGETHER", 3000)
    monkeypatch.setattr(byte_bpe, "CACHED", 5000)
    for text, ids in zip(mixed, bpe.encode(mixed), strict=True):
        assert memoryview(ids).cast("I").tolist() == reference.encode_ordinary(text)
    for row in byte_bpe.encode_documents(docs, path).select("doc.text", "encoded.*").collect():
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
        assert row["n_tokens"] == len(reference.encode_ordinary(row["text"] or ""))
    assert byte_bpe.encode_documents(no_docs, path).count() == 0
    stored = byte_bpe.encode_documents(docs, path).select("doc.doc_id", F.when(
        F.col("doc.text").isNotNull(), F.col("encoded.ids")).alias("ids"))
    decoded = byte_bpe.decode_ids(stored, path).select("doc.doc_id", "text").collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {doc_id: text for doc_id, text, *_ in rows}


def test_top_k_matches_all_products(spark):
    from tallyspark.llm.top_k import top_k

    draw = random.Random(5)
    vectors = [(i, [draw.gauss(0, 1) for _ in range(40)]) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, None), (302, [None, 1.0]), (303, [float("nan")] * 40), (None, [1.0] * 40)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors[:301]}
    expected = set()
    for i in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:5])}
    assert {tuple(r) for r in top_k(df, F.col("vec_id") % 50 == 0).collect()} == expected
    assert top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_top_k_names_each_neighbour_of_a_repeated_id_once(spark):
    from tallyspark.llm.top_k import top_k

    vectors = [(0, [1.0]), (0, [1.0]), *[(i, [float(i)]) for i in range(1, 10)], *[(9, [9.0])] * 6]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    for parts in (1, 4):
        found = top_k(df.repartition(parts), F.col("vec_id") == 0).orderBy("rank").collect()
        assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 9), (2, 8), (3, 7), (4, 6), (5, 5)]


def test_reordered_benchmark_items_are_found(spark, docs, no_docs):
    from tallyspark.llm.decontamination import benchmark_hits

    item = prose(50, 30).split()
    leaks = [(1, " ".join([*prose(51, 40).split(), *item[15:], *prose(52, 9).split(), *item[:15]]).upper()),
             (2, " ".join(item[:9]) + " " + prose(53, 50)), (3, None), (4, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, "x")],
                                      "item_id bigint, text string")
    found = benchmark_hits(spark.createDataFrame(leaks, "doc_id bigint, text string"), benchmark)
    assert {r["doc_id"]: [h["item_id"] for h in r["hits"]] for r in found.select("doc.doc_id", "hits").collect()} == {
        1: [7], 2: [], 3: [], 4: []}
    assert benchmark_hits(docs, benchmark.limit(0)).filter(F.size("hits") > 0).count() == 0
    assert benchmark_hits(no_docs, benchmark).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, no_docs, sf_small):
    from tallyspark.llm.language_id import identify_languages
    from tallyspark.llm.queries import document_languages

    got = document_languages(spark, sf_small).filter("held_out").select("doc_id", "lang_pred")
    true = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    right = got.join(true, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 34", None)], "doc_id int, text string, lang string")
    assert {r[0] for r in identify_languages(odd, F.lit(True)).select("guess.lang").collect()} == {"und"}
    assert identify_languages(no_docs, F.lit(True)).count() == 0


def test_toxic_words_are_marked(spark):
    from tallyspark.llm.toxicity import tag_toxicity

    texts = [(i, f"{prose(i, 40)} {'vile' if i % 4 == 0 else 'kind'}ness".replace("word", "w")) for i in range(400)]
    texts += [(400, None), (401, ""), (402, "nothing here")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    tagged = {r["doc_id"]: r for r in tag_toxicity(docs, labels).select("doc.*", "tagged.*").collect()}
    assert all((tagged[i]["score"] >= 0.7) == (i % 4 == 0 and i < 400) for i in tagged)
    assert [tagged[304]["text"][s["start"]:s["stop"]] for s in tagged[304]["spans"]] == ["vileness"]
    assert tag_toxicity(docs, labels.limit(0)).agg(F.max("tagged.score")).first()[0] == 0


def test_different_texts_with_a_common_sentence_all_count(spark):
    from tallyspark.llm.toxicity import tag_toxicity

    texts = [(i, f"Same start. {prose(i, 9)} {'vile' if i % 4 == 0 else 'kind'}ness.") for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    scores = {r["doc_id"]: r["score"] for r in tag_toxicity(docs, labels).select("doc.doc_id", "tagged.score").collect()}
    assert all((score >= 0.7) == (i % 4 == 0) for i, score in scores.items())


def test_longest_url_rule_wins(spark):
    from tallyspark.llm.queries import URL_RULES
    from tallyspark.llm.url_filter import judge_urls

    cases = {"https://WWW.Example.org/es/a?b": ("example.org/es/", "block"), "http://example.org/en/17": (
        "example.org/en/1", "block"), "http://a.org": (None, "allow"), "http://a.org/x": ("org/", "allow"),
        "x://b.com/de/#t": ("com/de/", "block"), "b.com/de/": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(url, "clash") for url in cases], "url string, host string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules).select("doc.url", "rule", "verdict").collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == cases
    assert judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(cases)


@pytest.mark.parametrize("sent_blocks", [2_000_000, 0])
def test_url_verdicts_equal_a_scan_of_all_rules(spark, monkeypatch, sent_blocks):
    from tallyspark.llm import url_filter

    monkeypatch.setattr(url_filter, "SENT_BLOCKS", sent_blocks)
    # Hosts and paths made up for this test, with repeats and one host in a third of the rows.
    draw = random.Random(8)
    hosts = [".".join(draw.choices(["a", "b", "c", "dd"], k=draw.randint(1, 4))) for _ in range(60)]
    paths = ["", "/", "/x", "/x/", "/x/y", "/longer/path/", "/z"]
    rules = sorted({(draw.choice(hosts), draw.choice(paths)) for _ in range(80)})
    rules = [(host, path, draw.choice(["allow", "block"])) for host, path in rules]
    parts = [(hosts[0] if i % 3 == 0 else draw.choice(hosts), draw.choice(paths) + draw.choice(["", "q"])) for i in range(600)]
    parts = [(host, path if path.startswith("/") else "") for host, path in parts]

    def expected(host, path):
        fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[2:] if fits else (None, "allow")

    pages = spark.createDataFrame([(i, f"http://{host}{path}") for i, (host, path) in enumerate(parts)], "id int, url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r["id"]: (r["rule"], r["verdict"]) for r in judged.select("doc.id", "rule", "verdict").collect()}
    assert got == {i: expected(*part) for i, part in enumerate(parts)}
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).isEmpty()


def test_surrogates_keep_kind_and_identity(spark, no_docs):
    from tallyspark.llm.pii import replace_personal_data

    # Names, addresses and numbers are made up for this test.
    texts = ["Mail Ann.Lee@mail6.example.com or ann.lee@mail6.example.com.", "Mrs Maria Keller met Mr Keller.",
             "Call +1 (582) 555-6123 or +1 582 555 6123.", "Card 4866513460247791.", "Nothing.", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r["doc_id"]: r["text"] for r in replace_personal_data(df, "key").select("doc.doc_id", "text").collect()}
    first, second = new[0].rstrip(".").split(" or ")
    assert first.removeprefix("Mail ").lower() == second and "lee" not in second
    words = new[1].rstrip(".").split()
    assert words[2] == words[5] != "Keller" and words[1].endswith("a") and words[1] != "Maria"
    numbers = ["".join(filter(str.isdigit, x)) for x in new[2].split(" or ")]
    assert numbers[0] == numbers[1] != "15825556123"
    card = [int(x) for x in new[3] if x.isdigit()]
    assert len(card) == 16 and sum(sum(divmod(x * (2 - i % 2), 10)) for i, x in enumerate(card)) % 10 == 0
    assert [new[i] for i in (4, 5, 6)] == texts[4:]
    assert replace_personal_data(no_docs, "key").count() == 0


def surrogate_texts(spark, texts):
    from tallyspark.llm.pii import replace_personal_data

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r["doc_id"]: r["text"] for r in replace_personal_data(df, "key").select("doc.doc_id", "text").collect()}
    return [new[i] for i in range(len(texts))]


def test_whole_names_are_replaced_wherever_they_stand(spark):
    # The people are made up for this test.
    texts = ["Mrs Maria Keller called. Keller left, and KELLER's car too; the keller stays.", "Mrs Anna Maria Keller",
             "Mr O'Brien's house. O'Brien sold it.", "Mr KELLER", "Frau Müller-Schmidt kam. Schmidt ging.",
             "Herr Dr. Jan van der Berg and Mr J. Lindt", "Keller without a title.", "I met Mr Keller. Then I left. Then it rained."]
    new = surrogate_texts(spark, texts)
    keller = new[3].removeprefix("Mr ").capitalize()
    assert keller != "Keller"
    maria = new[0].split()[1]
    assert new[0] == f"Mrs {maria} {keller} called. {keller} left, and {keller.upper()}'s car too; the keller stays."
    assert new[1].split()[2:] == [maria, keller] and new[1].split()[1] != "Anna" and maria != "Maria"
    brien = new[2].split("'s ")[0].removeprefix("Mr ")
    assert new[2] == f"Mr {brien}'s house. {brien} sold it." and "Brien" not in brien
    double = new[4].split()[1].split("-")
    assert new[4] == f"Frau {'-'.join(double)} kam. {double[1]} ging." and not {"Müller", "Schmidt"} & set(double)
    assert new[5].startswith("Herr Dr. ") and " van der " in new[5]
    assert not {"Jan", "Berg", "Lindt"} & set(new[5].split())
    assert new[6] == texts[6] and new[7] == texts[7].replace("Keller", keller)


def test_secrets_in_capitals_are_replaced_in_capitals(spark):
    # The secret is made up for this test.
    secret = "9233a8ec" * 5
    small, large = surrogate_texts(spark, [f"token = {secret}", f"TOKEN = {secret.upper()}"])
    assert small != f"token = {secret}" and large == small.upper()


def test_no_surrogate_shows_what_it_replaces(spark):
    # All names and addresses are made up for this test.
    names = ["Wyxy", "Wu", "Xu", "Qy", "Élÿ", "Øst", "Łęcki", "Ýrr", "Щукин", "Ωμέγα", "Ծովիկ"]
    names += [f"{a}{b}" for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "aeiouyw"]
    new = [text.removeprefix("Mr ") for text in surrogate_texts(spark, [f"Mr {name}" for name in names])]
    assert all(name.lower() not in other.lower() for name, other in zip(names, new))
    assert len(set(new)) == len(set(names))
    assert "xw" not in surrogate_texts(spark, ["qxw@xyw.com"])[0]


def test_account_numbers_keep_valid_check_digits(spark):
    # The account numbers are made up for this test, in the published example formats.
    numbers = ["DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR1420041010050500013M02606", "NL91ABNA0417164300"]
    for old, new in zip(numbers, surrogate_texts(spark, numbers)):
        plain = new.replace(" ", "")
        assert new != old and plain[:2] == old[:2]
        assert int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def test_a_phone_number_ends_where_the_next_number_starts(spark):
    # All numbers are made up for this test.
    phone, others = "+1 (826) 555-4081", ["190.137.223.204", "4866 5134 6024 7791", "219-09-9999"]
    alone, *new = surrogate_texts(spark, [phone, *others, *[f"{phone} {x}" for x in others]])
    assert alone != phone and not set(new) & set(others)
    assert new[3:] == [f"{alone} {x}" for x in new[:3]]


def test_pipeline_keeps_clean_documents(spark, sf_tiny):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    result = corpus_pipeline.run(spark, sf_tiny)
    assert result.filter("round_trip").count() == result.count() > 150


def test_pipeline_keeps_documents_without_any_language_label(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)],
                                 "doc_id bigint, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_languages(spark, docs, "").collect()] == [(1, "some words", "und")]
