"""The corpus operators against plain definitions, on small made-up rows.

ODD holds a null text, an empty one, white space only, repeated rows, a null id
and a long text."""

import collections
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breachlens.llm import batches, byte_pairs, decontamination, language_model, license_scan, main_text
from breachlens.llm import near_duplicates, quality_classifier, quality_rules, revisits, token_counts

WORDS = "the of river stone walks under bright morning sky while seven birds count small houses near old bridge".split()
SCHEMA = "doc_id long, text string, lang string, score string, bits string"


def prose(seed, length=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(length))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, prose(4)), (4, prose(4)), (None, prose(5)), (6, prose(6, 20_000)),
       (7, "Ünï 🎉 <|endoftext|> don't\n\nstop  now"), (8, prose(4) + " extra")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(key, text, "en" if key else None, "x", "y") for key, text in ODD], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (7, 0, 0), (99, 1, 0)], "doc_id long, quality int, toxic int")


def test_byte_pairs_match_the_library(spark, odd):
    definition = byte_pairs.read_definition()
    library = Tokenizer.from_str(definition)
    rows = byte_pairs.encode_documents(odd, definition).collect()
    wanted = [library.encode(text or "", add_special_tokens=False).ids for _, text in ODD]
    assert sorted(row["ids"] for row in rows) == sorted(wanted)
    assert sorted(row["decoded"] for row in rows) == sorted(text or "" for _, text in ODD)
    pairs, draw = byte_pairs.loaded(definition), random.Random(1)
    for _ in range(300):
        text = "".join(draw.choice("abcdeth ing\n'é漢🎉 0127#౜ᲀ") for _ in range(50))
        assert pairs.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_language_model_equals_its_formula(odd):
    marked = odd.withColumn("held_out", batches.remainder_is_one("doc_id", 5))
    rows = language_model.score_texts(marked, priors=(10.0, 3.0), block_bytes=2000).collect()
    assert len(rows) == len(ODD)
    tokens = [(key, [b"", b"", *(text or "").encode().lower().split(), b""]) for key, text in ODD]
    runs = collections.Counter()  # of one, two and three words; the first two of a text only open it
    states = collections.Counter()
    for key, own in tokens:
        if key is None or zlib.crc32(str(key).encode()) % 5 != 1:
            for place in range(2, len(own)):
                for context in range(3):
                    runs[context, *own[place - context:place + 1]] += 1
                    states[place == 2, *own[place - context:place]] += 1
    total = sum(count for run, count in runs.items() if run[0] == 0)
    vocabulary = sum(run[0] == 0 for run in runs)
    wanted = []
    for _, own in tokens:
        base = score = 0
        for place in range(2, len(own)):
            share = (runs[0, own[place]] + 0.5) / (total + 0.5 * (vocabulary + 1))
            base += math.log10(share)
            for context, prior in ((1, 10), (2, 3)):
                before = own[place - context:place]
                share = (runs[context, *before, own[place]] + prior * share) / (states[place == 2, *before] + prior)
            score += math.log10(share)
        wanted.append((len(own) - 2, round(base, 5), round(score, 5)))
    assert sorted((r["n_tokens"], round(r["base_score"], 5), round(r["score"], 5)) for r in rows) == sorted(wanted)


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(2)
    bits = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        bits.append(draw.choice(bits) ^ sum(1 << place for place in draw.sample(range(64), draw.randrange(1, 4))))
    bits = list(dict.fromkeys(bits))
    root = list(range(len(bits)))
    for _ in bits:
        for a, one in enumerate(bits):
            for b in range(a):
                if (one ^ bits[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in range(len(bits))):
            break
    frame = spark.createDataFrame([(near_duplicates.signed(own),) for own in bits], "bits long")
    found = dict(near_duplicates.components(near_duplicates.links(frame)).collect())
    groups, wanted = collections.defaultdict(set), collections.defaultdict(set)
    for place, own in enumerate(bits):
        groups[found.get(near_duplicates.signed(own), near_duplicates.signed(own))].add(own)
        wanted[root[place]].add(own)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    one, two, three = (prose(number, 80) for number in (1, 2, 3))
    rows = [(1, one), (1, two), (1, two), (2, one), (3, three), (3, two), (None, one)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("own"))
    kept = near_duplicates.drop_near_duplicates(frame)
    assert kept.columns == ["doc_id", "text", "id"]
    assert sorted((row["doc_id"] or 0, row["text"]) for row in kept.collect()) == sorted(
        [(0, one), (1, one), (1, two), (3, three)])


def test_fingerprints_equal_their_definition():
    for text in ("a", "a b", "One two  three\tfour", prose(5, 90)):
        words = text.lower().split()
        runs = [" ".join(words[start:start + 3]) for start in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(own >> bit & 1 for own in hashes) > len(hashes))
        assert near_duplicates.fingerprint(text.encode()) == bits
    assert near_duplicates.fingerprint(b" \n") == 0


def test_masks_cover_every_pair_of_positions():
    masks = near_duplicates.covering_masks()
    assert all(any(not mask >> a & 1 and not mask >> b & 1 for mask in masks) for a in range(64) for b in range(64))


def test_one_document_of_each_group_stays(odd):
    groups = {row["doc_id"]: row["component_id"] for row in near_duplicates.group_near_duplicates(odd).collect()}
    assert groups[1] == groups[2] == groups[3] == 1
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == sorted({key or 0 for key in groups if key is None
                                                                           or groups[key] == key})


def test_quality_measures_and_bounds(odd, labels):
    rows = quality_rules.apply_quality_rules(odd, labels).collect()
    assert len(rows) == len(ODD)
    assert {row["doc_id"]: row["n_words"] for row in rows}[6] == 20_000
    words, lengths = np.array([0, 1, 2, 3] * 5 + [7] * 9), np.array([20, 9])
    assert quality_rules.in_repeated_windows(words, lengths).tolist() == [True] * 29
    # no rejection among n texts: the bound solves (1 - rate) ** n = error
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    good, bad = np.zeros(201, int), np.zeros(201, int)
    good[3], bad[80] = 5000, 100
    assert 3 / 200 <= quality_rules.choose_cutoff(good, bad, 0.005, 0.01) < 80 / 200
    assert quality_rules.choose_cutoff(good // 100, bad, 0.005, 0.01) == 1.0
    assert quality_rules.keep_good_documents(odd, labels).columns == odd.columns


def test_three_hundred_good_texts_certify_joint_cutoffs(spark):
    draw = np.random.default_rng(5)
    rows, marks = [], []
    for number in range(1000):
        bad = number % 10 == 0
        shares = draw.uniform(0, 0.1, 4)
        shares[number // 10 % 2] += 0.5 * bad
        rows.append((number, "small" if number < 700 else "tiny", *shares.tolist()))
        if number < 350 or number >= 900:
            marks.append((number, int(not bad)))
    measures = spark.createDataFrame(rows, "key long, stratum string, " + ", ".join(
        f"{rule} double" for rule in quality_rules.RULES))
    cutoffs = quality_rules.learn_cutoffs(measures, spark.createDataFrame(marks, "doc_id long, quality int"))
    assert all(0.1 <= cutoffs["small"][rule] <= 0.51 for rule in quality_rules.RULES[:2])
    assert set(cutoffs["tiny"].values()) == {1.0}  # 90 good texts certify nothing


def test_classifier_learns_an_interaction():
    draw = np.random.default_rng(0)
    features = draw.random((4000, 3))
    good = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(int)
    model = quality_classifier.fit(features[:3000], good[:3000])
    assert ((model.scores(features[3000:]) >= 0.5) == good[3000:]).mean() > 0.85


def test_classifier_on_held_out_documents(spark, odd, labels, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_classifier.quality_scores(spark, folder).where("held_out").join(known, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert quality_classifier.keep_likely_good(odd, labels.where("false")).count() == len(ODD)


def test_phrases_and_chains(odd):
    automaton = license_scan.LicenseAutomaton(license_scan.TEMPLATES, license_scan.PHRASES)
    draw, pool = random.Random(3), [words for _, words in automaton.templates + automaton.phrases]
    for _ in range(300):
        words = []
        while len(words) < 40:
            own = draw.choice(pool)
            start = draw.randrange(len(own))
            words += own[start:start + draw.randrange(1, 9)] + [b"zz"] * (draw.random() < 0.3)
        places = [start for _, phrase in automaton.phrases for start in range(len(words))
                  if words[start:start + len(phrase)] == phrase]
        found = next(license_scan.scan_texts(automaton, [b" ".join(words)]))
        assert (found["n_base"], found["first_word"]) == (len(places), min(places, default=None))
    changed = license_scan.TEMPLATES[0][1].replace("free of charge", "gratis").encode()
    assert next(license_scan.scan_texts(automaton, [changed]))["labels"] == "mit"
    assert license_scan.scan_licenses(odd).count() == len(ODD)


def test_license_spans_show_where_a_template_stands(spark):
    permission, gpl = (license_scan.TEMPLATES[number][1] for number in (0, 4))
    size, other = (len(batches.words_of(text.encode())) for text in (permission, gpl))
    changed = permission.replace("free of charge", "gratis")
    text = f"{prose(1, 50)} {permission} {prose(2, 400)} {changed} {prose(3, 9)} {gpl}"
    rows = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    found = {row["doc_id"]: [tuple(span) for span in row["spans"]] for row in rows.collect()}
    second, third = 450 + size, 459 + 2 * size - 2
    assert found == {2: [], 1: [
        ("mit", 50, 49 + size, size, 1.0), ("mit", second, second + size - 3, size - 3, 1 - 3 / size),
        ("gpl", third, third + other - 1, other, 1.0)]}


# A made-up page with the parts that do not belong to an article.
PAGE = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies. <p>ok</div><article><h1>Title &amp; more</h1><p>First <a href="a>b">link</a>
para&shy;graph&nbsp;here.<p>Short.<div class="AdBox">buy</div><script>var p = "</p>";</script><p>Last <b>words</b>.</article>
<form><p>Subscribe now to our letter.</form><section id="comments"><p>Great article, I liked it.</section>
<footer>&copy; me</footer></body>"""


def test_main_text():
    assert main_text.extract(PAGE) == "Title & more\nFirst link para\xadgraph here.\nShort.\nLast words."
    assert [main_text.extract(page) for page in ("", "<p>", "<nav>a</nav>")] == ["", "", ""]


@pytest.mark.parametrize("around", ['<div class="content-sidebar-wrap">', '<div class="layout has-sidebar">', "<form>",
                                    '<form id="form1"><div class="page footer-fixed"><div id="with-comments">'])
def test_names_around_the_whole_page_do_not_hide_its_article(around):
    # made-up article and reader comments
    article = [f"Paragraph {number} tells of the {prose(number, 20)}." for number in range(5)]
    page = "".join(f"<p>{text}</p>" for text in article)
    comments = '<section id="comments">' + "<article><p>I liked reading this very much.</article>" * 9 + "</section>"
    for inner in (page, f"<article>{page}</article>", f"<main><div class='has-ads'>{page}</div></main>"):
        for text in (f"{around}{inner}{comments}", f"{around}{inner}</div></form>{comments}"):
            assert main_text.extract(f"<body><nav>Menu</nav>{text}</body>") == "\n".join(article)


@pytest.mark.parametrize("icon", ['<svg class="icon"/>', "<svg/><svg><path/></svg>", "<button>", "<object data=a>",
                                  "<button><p>Second one stays too.<button>b</button>", "<object><object></object>a</object>"])
def test_icons_and_unclosed_buttons_hide_nothing_after_them(icon):
    text = main_text.extract(f"<article><p>The first part is here.</p>{icon}<p>The last part is here.</p></article>")
    assert text.startswith("The first part is here.") and text.endswith("The last part is here.")
    assert ("Second one stays too." in text) == ("Second" in icon)
    assert main_text.extract("<p>This is read.</p><script>var hidden = 1; <p>This is not read.</p>") == "This is read."


def test_an_articles_own_header_stays():
    # made-up page with a site header, an article with its own, and a comment
    page = ("<header><p>The name of the site stands here.</p></header><article><header><h1>The title</h1>"
            "<p>This paragraph leads into the article.</p></header><p>And this one goes on with it.</p></article>")
    assert main_text.extract(page) == ("The title\nThis paragraph leads into the article.\n"
                                       "And this one goes on with it.")


def test_links_are_seen_at_any_depth():
    deep = "<a href=x><b><i><u><span>Go on to the next page of this list</span></u></i></b></a>"
    blocks, _ = main_text.blocks_of(f"<p>{deep}</p><p><a name=top>A named place is no link.</p>")
    assert [block.linked for block in blocks] == [1.0, 0.0]


@pytest.mark.parametrize("unit", ["<li><a href=x>Link {}</a>", "<div class=nav-x>", "<p>Words {}.</p><div><a href=x>go</a></div>"])
def test_long_pages_take_time_in_proportion(unit):
    page = "<p>This is the only paragraph of the page.</p>" + "".join(map(unit.format, range(50_000)))
    start = time.process_time()
    main_text.extract(page)
    assert time.process_time() - start < 20  # some seconds; a quadratic search would take many minutes


def test_minimum_cut_is_cheapest():
    draw = random.Random(4)
    for _ in range(100):
        size = draw.randrange(1, 8)
        costs = [draw.uniform(-2, 2) for _ in range(size)]
        edges = [(a, b, draw.random()) for a in range(size) for b in range(a) if draw.random() < 0.5]

        def price(labels):
            return (sum(abs(cost) for cost, label in zip(costs, labels) if label != (cost > 0))
                    + sum(weight for a, b, weight in edges if labels[a] != labels[b]))

        best = min(price([number >> place & 1 for place in range(size)]) for number in range(2 ** size))
        assert price(main_text.minimum_cut(costs, edges)) == pytest.approx(best)


def test_segmentation_is_the_best():
    scores = {"a": -1.0, "ab": -1.5, "abc": -4.0, "b": -2.0, "bc": -1.2, "c": -2.0}
    assert token_counts.segment_words({"abc", "ab", "abq", ""}, scores) == {
        "": (0.0, 0), "ab": (-1.5, 1), "abc": (-2.2, 2), "abq": (-1.5 - 14.0, 2)}

    def every_way(word):
        if not word:
            yield 0.0, 0
        for end in range(1, len(word) + 1):
            if word[:end] in scores:
                yield from ((scores[word[:end]] + score, count + 1) for score, count in every_way(word[end:]))

    draw = random.Random(9)
    scores = {"".join(draw.choices("abc", k=size)): -draw.uniform(1, 9) for size in (2, 2, 3, 3, 4, 5) for _ in range(3)}
    scores |= {letter: -draw.uniform(5, 9) for letter in "abc"}
    words = {"".join(draw.choices("abc", k=draw.randrange(1, 11))) for _ in range(200)}
    found = token_counts.segment_words(words, scores)
    for word in words:
        score, count = max(every_way(word))
        assert found[word] == (pytest.approx(score), count)


def test_counts_of_quality_rules_equal_their_definition():
    draw = random.Random(10)
    texts = [None, "", "\n \n", "é# a|b\n\u00a0x\n", "one two " * 40, prose(1, 7)]
    texts += ["".join(draw.choice(["a", "b", "ü$"]) + draw.choice(" \n\t") for _ in range(draw.randrange(60))) for _ in range(200)]
    found = quality_rules.measure_texts(pa.array(texts, pa.string()))
    for place, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = collections.Counter(tuple(words[start:start + 8]) for start in range(len(words) - 7))
        repeated = {start + offset for start in range(len(words) - 7) if windows[tuple(words[start:start + 8])] > 1
                    for offset in range(8)}
        wanted = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_repeat_words": len(repeated),
                  "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": len(lines) - len(set(lines))}
        assert {name: found[name][place] for name in wanted} == wanted


def test_paraphrased_benchmark_items_are_found(spark):
    items = [(number, prose(100 + number, 30)) for number in range(20)] + [(90, None), (91, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(number, prose(number, 200)) for number in range(60)] + [(60, None), (61, "")]
    for number, text in items[:20]:
        words = text.split()
        words[7] = words[19] = "changed"
        docs.append((1000 + number, prose(500 + number, 70) + " " + " ".join(words) + " " + prose(600 + number, 90)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(row["id"], row["item_id"]) for row in decontamination.find_leaks(frame, benchmark).collect()}
    assert found == {(1000 + number, number) for number in range(20)}
    assert decontamination.drop_leaking_documents(frame, benchmark).count() == 62
    assert decontamination.find_leaks(frame.where("false"), benchmark).count() == 0


def test_nine_of_ten_loose_paraphrases_are_found(spark):
    # Of each item, made up of rare words, a tenth is left out and a tenth changed.
    draw = random.Random(11)

    def rare(length):
        return [draw.choice(WORDS) + str(draw.randrange(3000)) for _ in range(length)]

    items = {number: rare(40) for number in range(200)}
    docs = [(number, " ".join(rare(60) + [
        own if chance < 0.9 else "changed" for own, chance in ((own, draw.random()) for own in words) if draw.random() < 0.9
    ] + rare(90))) for number, words in items.items()] + [(1000 + number, " ".join(rare(200))) for number in range(200)]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(number, " ".join(own)) for number, own in items.items()], "item_id long, text string"))
    pairs = {(row["id"], row["item_id"]) for row in found.collect()}
    assert all(one == other for one, other in pairs) and len(pairs) >= 180


def test_short_benchmark_items_are_found_among_many(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text").collect()
    split = [batches.words_of((row["text"] or "").encode()) for row in rows]
    texts = [[word.decode() for word in words] for words in split if len(words) > 60]
    draw = random.Random(7)

    def passage(length):
        words = draw.choice(texts)
        start = draw.randrange(len(words) - length)
        return " ".join(words[start:start + length])

    items = [(number, passage(5 + number % 6 if number < 100 else 30)) for number in range(2000)]
    docs = [(number, f"{passage(40 + number % 17)} {items[number][1]} {passage(50)}") for number in range(100)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    shares = {(row["id"], row["item_id"]): row["common_share"] for row in found}
    assert [number for number in range(100) if shares.get((number, number)) != 1] == []


def test_long_quotes_of_longer_items_are_found(spark):
    items = [(number, prose(900 + number, 120)) for number in range(20)]
    docs = [(number, prose(number, 200)) for number in range(40)]
    for number, text in items:
        quote = " ".join(text.split()[number * 3:number * 3 + 60])
        docs.append((1000 + number, f"{prose(300 + number, 50)} {quote} {prose(400 + number, 50)}"))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((row["id"], row["item_id"]) for row in found) == [(1000 + number, number) for number in range(20)]


def test_very_short_items_count_with_their_answer(spark):
    benchmark = spark.createDataFrame([(1, "largest moon", "Titan"), (2, "largest moon", None), (3, "the moon", "moon"),
                                       (4, "who", "Ada Lovelace")], "item_id long, text string, answer string")
    near, far = prose(1, 10), prose(2, 200)
    docs = spark.createDataFrame([
        (1, f"{far} its largest moon is Titan {far}"), (2, f"{far} its largest moon {far} Titan"),
        (3, f"{far} largest {near} moon Titan"), (4, "The largest moon"), (5, "Who? Lovelace, Ada"), (6, "moon who")],
        "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((row["id"], row["item_id"], row["common_share"]) for row in found) == [(1, 1, 1.0), (5, 4, 1.0)]


def test_sets_of_items_share_no_weights(monkeypatch):
    monkeypatch.setattr(decontamination, "TERMS", 4)
    items = [{"text": text, "answer": None} for text in ("a b c", "b c d", "e", "a b c d e f", None, "g")]
    sets = [[item["text"] for item in own] for own in decontamination.item_sets(items)]
    assert sets == [["a b c", "b c d"], ["e"], ["a b c d e f"], [None, "g"]]


def test_rules_are_learnt_when_every_text_is_labelled(spark):
    draw = random.Random(8)
    rows = [(key, "en", *[draw.uniform(0.5, 0.9) if key % 4 == 0 else draw.uniform(0, 0.2) for _ in quality_rules.RULES])
            for key in range(4000)]
    measures = spark.createDataFrame(rows, "key long, stratum string, " + ", ".join(
        f"{rule} double" for rule in quality_rules.RULES))
    marks = spark.createDataFrame([(key, int(key % 4 > 0)) for key in range(4000)], "doc_id long, quality int")
    cutoffs = quality_rules.learn_cutoffs(measures, marks)["en"]
    failed = [any(value > cutoffs[rule] for rule, value in zip(quality_rules.RULES, row[2:])) for row in rows]
    assert sum(failed[::4]) > 950 and sum(failed) - sum(failed[::4]) <= 0.02 * 3000


def test_revisits_take_the_latest_earlier_response(spark):
    def capture(number, kind, day, etag, url="http://www.A.com/x/?utm_source=q#top", body=None):
        return (number, kind, url, f"2024-01-{day:02} 10:00:00", 200, [("ETag", etag), ("Length", kind)], body)

    rows = [capture(1, "response", 1, "a", body="one"), capture(2, "response", 3, "b", "https://a.com/x", "two"),
            capture(3, "revisit", 2, "a"), capture(4, "revisit", 9, "b"), capture(5, "revisit", 9, "a"),
            capture(6, "revisit", 9, "b", "http://b.com/"), capture(7, "revisit", 9, "b", None)]
    frame = spark.createDataFrame(rows, "record_id long, kind string, url string, captured_at string, status int, "
                                  "headers array<struct<name string, value string>>, body string")
    found = {row["record_id"]: row for row in revisits.resolve_revisits(
        frame.withColumn("captured_at", F.to_timestamp("captured_at"))).collect()}
    assert {number: (row["outcome"], row["body"]) for number, row in found.items()} == {
        3: ("resolved", "one"), 4: ("resolved", "two"), 5: ("changed", None), 6: ("missing", None), 7: ("missing", None)}
    assert [tuple(own) for own in found[4]["headers"]] == [("Length", "response"), ("ETag", "b")]


def test_revisits_without_place_and_error_pages(spark):
    rows = [("response", None, 1, 200, '"n"'), ("response", "http://a.com", None, 200, '"n"'),
            ("revisit", None, 2, 304, '"n"'), ("revisit", "http://a.com", None, 304, '"n"'),
            ("response", "http://b.com", 1, 200, 'W/"q"'), ("response", "http://b.com", 2, 500, '"down"'),
            ("response", "http://b.com", 2, None, '"odd"'), ("revisit", "http://b.com", 3, 304, '"q"')]
    frame = spark.createDataFrame(
        [(number, kind, url, day and f"2024-01-0{day}", status, [("ETag", etag)], f"body {number}")
         for number, (kind, url, day, status, etag) in enumerate(rows)],
        "record_id long, kind string, url string, captured_at string, status int, "
        "headers array<struct<name string, value string>>, body string")
    frame = frame.withColumn("captured_at", F.to_timestamp("captured_at"))
    found = revisits.resolve_revisits(frame).collect()
    assert sorted((row["record_id"], row["outcome"], row["body"]) for row in found) == [
        (2, "missing", None), (3, "missing", None), (7, "resolved", "body 4")]
    assert revisits.resolve_revisits(frame.where("false")).isEmpty()


def test_empty_tables(spark, odd, labels):
    none = odd.where("false")
    marked = none.withColumn("held_out", F.lit(False))
    assert language_model.score_texts(marked).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert quality_rules.apply_quality_rules(none, labels).count() == 0
    assert quality_rules.keep_good_documents(none, labels).count() == 0
    assert token_counts.count_tokens(none, {"a": -1.0}).count() == 0
    assert quality_classifier.keep_likely_good(none, labels).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert byte_pairs.digest_documents(none, byte_pairs.read_definition()).count() == 0
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))
    assert main_text.extract_main_text(pages).count() == 0
