"""Hand-worked cases for extraction, enrichment, graph, sentences, evaluation and models."""

from __future__ import annotations

from pyspark.sql import functions as F

from kosakata.functions.posmaps import display_label, gold_label, normalize_dictionary_pos
from kosakata.functions.wordsets import WordList
from kosakata.operators import components, enrich, evaluate, extract, graph, inference, reports, sentences


def test_section_filter_cases():
    keep_no_div = "<html><body><article><p>x</p></article></body></html>"
    keep_link = '<div class="nav section"><a href="/Sukan/1">S</a></div><article><p>x</p></article>'
    drop_no_links = '<div class="section"><span>Utama</span></div><article><p>x</p></article>'
    drop_other = '<div class="section"><a href="/dunia">D</a><a>no href</a></div>'
    assert extract.news_page_fields(keep_no_div)[0]
    assert extract.news_page_fields(keep_link)[0]
    assert not extract.news_page_fields(drop_no_links)[0]
    assert not extract.news_page_fields(drop_other)[0]


def test_article_extraction_with_broken_markup():
    page = (
        "<head><script>if(a<b){document.write('</p>')}</script><style>p{x:1}</style></head>"
        '<h1 class="big title">  Gol &amp; menang\n</h1>'
        "<article><p> satu </p><p><b>dua<p>tiga</p>"
        '<div class="text-promo"><p>iklan</p></div>'
        '<div class="related-article-inside-body"><p>baca</p></div><p>  </p></article>'
    )
    ok, has_article, title, content = extract.news_page_fields(page)
    assert (ok, has_article, title) == (True, True, "Gol & menang")
    assert content.split("\n") == ["satu", "dua", "tiga", ""]
    assert extract.news_page_fields("<h1>404</h1><p>x</p>") == (True, False, "No title found", None)
    assert extract.news_page_fields("<article>no paragraphs</article>")[3] == ""


def test_dictionary_page_fields():
    page = (
        '<div class="panel-body"><div id="1"><b>Definisi :</b> satu ; <i>a</i></div>'
        '<div id="2">dua</div><div id="4">empat</div></div>'
        '<table class="info"><tr><td><font>[ kata nama ; 2 ]</font></td></tr>'
        "<tr><th>Tesaurus</th></tr><tr><td><span> akar </span> (bentuk dasar)</td></tr>"
        '<tr><td><b>Bersinonim dengan</b> <a href="#">x</a>, <a href="#">y</a></td></tr>'
        '<tr><td><b>dalam konteks</b> <a href="#"> Tiada Maklumat </a></td></tr>'
        '<tr><td><b>Kata Terbitan : </b><i><a href="#">berakar</a>, <a href="#">akaran</a></i></td></tr></table>'
    )
    f = extract.dictionary_page_fields(page)
    assert f["definitions"] == ["Definisi : satu ; a", "dua"]
    assert f["raw_pos"] == "kata nama"
    assert f["synonyms"] == ["x"] and f["contexts"] == ["Tiada Maklumat"] and f["antonyms"] == []
    assert f["stemmed_word"] == "akar"
    assert f["derived_words"] == ["berakar", "akaran"]
    bare = extract.dictionary_page_fields('<div class="panel-body"></div>')
    assert bare["definitions"] == [] and bare["raw_pos"] is None and bare["stemmed_word"] is None


def test_pos_maps(spark):
    df = spark.createDataFrame([("adjektif",), ("kata nama",), ("Kata Nama",), ("kata seru",), (None,)], "p string")
    got = [r.p for r in df.select(normalize_dictionary_pos(F.col("p")).alias("p")).collect()]
    assert got == ["kata sifat", "kata nama", "", "", None]
    df = spark.createDataFrame([("NOUN",), ("CCONJ",), ("noun",)], "t string")
    got = [(r.d, r.g) for r in df.select(display_label(F.col("t")).alias("d"), gold_label(F.col("t")).alias("g")).collect()]
    assert got == [("Kata Nama", "kata nama"), ("Unknown", "kata hubung"), ("Unknown", None)]


def test_relation_edges_skip_empty_markers(spark):
    lex = spark.createDataFrame(
        [("w", " akar ", [" x ", "x", "Tiada Maklumat", ""], None)],
        "word string, stemmed_word string, synonyms array<string>, antonyms array<string>",
    )
    for c in ("contexts", "derived_words", "hypernyms", "hyponyms", "meronyms", "holonyms"):
        lex = lex.withColumn(c, F.array().cast("array<string>"))
    got = sorted(tuple(r) for r in graph.relation_edges(lex).collect())
    assert got == [("w", "HAS_STEMMED_WORD", "Stemmed Word", "akar"), ("w", "HAS_SYNONYM", "Synonym", "x")]


def test_components_reach_the_fixed_point(spark):
    pairs = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "e"), ("f", "f")], "word_a string, word_b string")
    got = {r.node: r.component for r in components.connected_components(pairs).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}
    chain = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)][::-1], "word_a string, word_b string")
    got = {r.component for r in components.connected_components(chain).collect()}
    assert got == {"n0000"}


def test_match_sentences_uses_lexicon_order(spark):
    words = spark.createDataFrame([("gol", 1, 0), ("bola", 1, 1), ("menang", 2, 0)], "word string, first_doc bigint, first_pos int")
    sents = spark.createDataFrame([(1, 1, "Bola golf."), (1, 2, "Tiada."), (2, 1, "MENANG-bola")],
                                  "doc_id bigint, sentence_no int, sentence string")
    got = sorted((r.doc_id, r.sentence_no, r.matched_word) for r in sentences.match_sentences(sents, words).collect())
    assert got == [(1, 1, "gol"), (2, 1, "bola")]


def test_sentence_polarity_formula(spark):
    matched = spark.createDataFrame([(1, 1, "Baik, baik! buruk x"), (1, 2, "...")], "doc_id bigint, sentence_no int, sentence string")
    valence = spark.createDataFrame([("baik", 2.0, "base"), ("BAIK", 4.0, "supplement"), ("buruk", -1.0, "base")],
                                    "word string, valence double, source_list string")
    rows = {r.sentence_no: r for r in sentences.sentence_polarity(matched, valence).collect()}
    s = 3.0 + 3.0 - 1.0
    assert abs(rows[1].compound_score - s / (s * s + 15) ** 0.5) < 1e-12
    assert (rows[1].positive_score, rows[1].negative_score, rows[1].neutral_score) == (0.5, 0.25, 0.25)
    assert rows[1].sentiment_category == "Positive"
    assert (rows[2].positive_score, rows[2].compound_score, rows[2].sentiment_category) == (0.0, 0.0, "Neutral")


def test_ngram_overlap_examples(spark):
    pairs = spark.createDataFrame([("a b c", "a b d e"), ("a", "a"), ("x y", None)], "c string, r string")
    stop = WordList.of(spark, ["the"])
    got = [(round(r.precision, 6), round(r.recall, 6), round(r.f1, 6))
           for r in evaluate.ngram_overlap(pairs, "c", "r", stop).collect()]
    assert got == [(0.5, round(1 / 3, 6), 0.4), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)]


def test_sentiment_distribution_and_entropy(spark):
    v = spark.createDataFrame([("a", 1.0, "Positive"), ("b", 2.0, "positive"), ("c", -1.0, "Negative"),
                               ("d", 0.0, None), ("e", None, "Positive"), ("f", float("nan"), "Negative")],
                              "name string, sentiment_score double, sentiment_label string")
    dist = reports.sentiment_distribution(v)
    assert {r.label: r.proportion for r in dist.collect()} == {"positive": 0.5, "negative": 0.25, "neutral": 0.25}
    assert abs(reports.sentiment_entropy(dist).first().entropy - 1.5) < 1e-12
    assert reports.dominant_sentiment(dist).first().label == "positive"


def test_star_scores_and_failure_isolation(spark):
    words = spark.createDataFrame([(w,) for w in ("a", "b", "c", "d", "e", "bad")], "word string")
    labels = {"a": "1 star", "b": "2 stars", "c": "3 stars", "d": "4 stars", "e": "5 stars"}

    def rater(word):
        if word == "bad":
            raise ValueError(word)
        return labels[word], 0.8

    got = {r.word: r.sentiment_score for r in inference.word_sentiment_score(words, rater).collect()}
    assert got == {"a": -0.8, "b": -0.4, "c": 0.0, "d": 0.4, "e": 0.8, "bad": None}


def test_annotation_errors_are_per_word(spark):
    words = spark.createDataFrame([("baik",), ("rosak",), ("kosong",)], "word string")
    senses = spark.createDataFrame([("1-n", "baik", "zsm", "baik sekali"), ("2-n", "baik", "zsm", "lain")],
                                   "synset_id string, lemma string, lang string, gloss string")

    def annotator(word):
        if word == "rosak":
            raise RuntimeError("model failed")
        return "positive", [] if word == "kosong" else ["ADJ", "NOUN"]

    got = {r.word: tuple(r)[1:] for r in inference.annotate_words(words, annotator, senses, enrich.word_senses).collect()}
    assert got == {"baik": ("positive", "ADJ", "1-n"), "rosak": ("Error", "Error", "Error"),
                   "kosong": ("positive", "Unknown", "Unknown")}


def test_word_senses_ties_go_to_largest_id(spark):
    words = spark.createDataFrame([("gol",)], "word string")
    senses = spark.createDataFrame([("01-n", "gol", "zsm", "x y"), ("02-n", "gol", "zsm", "p q"),
                                    ("03-n", "gol", "eng", "gol")],
                                   "synset_id string, lemma string, lang string, gloss string")
    assert enrich.word_senses(words, senses).first().word_sense == "02-n"


def test_first_matched_sentences_without_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(sentences, "FIRST_IDS", 10)
    split, seen = sentences.split_sentences, []
    monkeypatch.setattr(sentences, "split_sentences", lambda part: seen.append(part.count()) or split(part))
    records = spark.range(500, 5500).select(
        F.col("id").alias("doc_id"), F.expr("if(id % 7 = 0, 'Satu gol. Dua gol.', 'Tiada apa.')").alias("content")
    )
    words = spark.createDataFrame([("gol", 1, 1)], "word string, first_doc bigint, first_pos int")
    few = sentences.first_matched(records, records.select("doc_id"), words, 5).orderBy("rank").collect()
    assert [(r.rank, r.doc_id, r.sentence_no) for r in few] == [(1, 504, 1), (2, 504, 2), (3, 511, 1), (4, 511, 2), (5, 518, 1)]
    assert seen == [10, 100]
    assert sentences.first_matched(records, records.select("doc_id"), words, 9999).count() == 2 * 714
    assert sentences.first_matched(records.limit(0), records.limit(0).select("doc_id"), words, 5).count() == 0
