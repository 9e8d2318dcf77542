"""Tests for fuzzy term matching, quotation handling and training the toxicity lexicon."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linemill.llm import queries, toxicity_training
from linemill.llm.fuzzy_lexicon import FuzzyLexicon
from linemill.llm.term_hits import Context, find_hits
from linemill.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from linemill.llm.toxicity_training import train_toxicity
from linemill.sources.archive import read_table
from tests.llm import corpus
from tests.llm.corpus import SAMPLE_DIR, documents, generate_text, read_sample_rows
from tests.support import collect_sorted_rows

# The insults in this file are synthetic test data.
MODEL = ToxicityModel(
    {
        "idiot": (0.9, 0.6),
        "worthless": (0.9, 0.6, 0.4),
        "loser": (0.9, 0.6),
        "moron+": (0.8,),
    },
    when_alone={"loser": 0.1},
    innocent=frozenset({"closer", "idiom"}),
    base_rate=0.01,
)


def edit_distance(word, term):
    row = list(range(len(word) + 1))
    for term_char in term:
        previous_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            substitution_cost = previous_row[i] + (term_char not in (word_char, "+"))
            row.append(
                min(
                    row[-1] + (term_char != "+"),
                    previous_row[i + 1] + 1,
                    substitution_cost,
                )
            )
    return row[-1]


def encode_code_points(words):
    lengths = np.array([*map(len, words)], int)
    ends = np.cumsum(lengths)
    return np.array([*map(ord, "".join(words))], int), ends - lengths, ends


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.from_regex(r"[abé]{1,5}\+?", fullmatch=True), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéx", min_size=1, max_size=12), max_size=20),
)
def test_automaton_matches_brute_force_edit_distance(max_edits, words):
    expected = []
    for word_index, word in enumerate(words):
        candidates = {
            t: d
            for t in sorted(max_edits)
            if (d := edit_distance(word, t)) <= max_edits[t]
        }
        expected += [
            (word_index, term, d)
            for term, d in candidates.items()
            if d == min(candidates.values())
        ]
    assert list(FuzzyLexicon(max_edits).match(*encode_code_points(words))) == expected


def test_automaton_state_eviction_within_text_does_not_change_matches():
    words = corpus.generate_words(40_100, 1)
    max_edits = dict.fromkeys(words[::2_000], 1)
    default_lexicon = FuzzyLexicon(max_edits)
    low_memory_lexicon = FuzzyLexicon(max_edits, max_bytes=1_000)
    matches = list(low_memory_lexicon.match(*encode_code_points(words)))
    assert matches == list(default_lexicon.match(*encode_code_points(words)))
    assert {(n, word, 0) for n, word in enumerate(words) if word in max_edits} <= set(
        matches
    )
    assert low_memory_lexicon.nbytes < default_lexicon.nbytes / 2


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("What an idiot.", Context.DIRECT),
        ("I said that you are an idiot.", Context.DIRECT),
        ('"Fine," you idiot, "fine."', Context.DIRECT),
        ("She said so.\nWhat an idiot.", Context.DIRECT),
        ("The mayor called the critic an idiot.", Context.REPORTED),
        ("The sign read “go home, idiot” in red.", Context.QUOTED),
        ("Hello\n> you idiot\nPlease be civil.", Context.QUOTED),
        ('He wrote "you idiot" and was banned.', Context.CITED),
    ],
)
def test_context_window_distinguishes_quotation_from_direct_abuse(text, context):
    _, (hit,), _ = find_hits(pa.array(['he said "é', text, '"']), {"idiot": 1})
    assert (text[hit.start : hit.end], hit.context) == ("idiot", context)


def test_scores_misspelled_quoted_and_edge_case_texts(spark):
    toxic = ["IDIOT!!!", "you 1d10t", "id*ot", "wrthles junk", "morons", "loser, loser"]
    clean = [
        None,
        "",
        "come closer",
        "an idiom",
        'He wrote "idiot" once.',
        "the loser pays",
    ]
    toxic.append(generate_text(300_000, 1) + " idiiot")
    clean.append("x" * 500_000)
    rows = [*enumerate(toxic + clean), (None, "idiot"), (50, "fine"), (50, "fine")]
    docs_df = documents(spark, rows)
    scored = collect_sorted_rows(
        score_toxicity(docs_df, MODEL).select("doc_id", "predicted", "score")
    )
    assert [row[1] for row in scored] == [1] * (1 + len(toxic)) + [0] * (len(clean) + 2)
    assert scored[-1][2] == pytest.approx(0.01)
    filtered_df = drop_toxic(docs_df, MODEL)
    corpus.assert_extra_columns_preserved(filtered_df, docs_df)
    assert filtered_df.count() == len(clean) + 2


def test_training_learns_toxic_terms_and_ignores_filler_from_near_duplicates(spark):
    rng = random.Random(0)
    vocabulary = [*corpus.generate_words(300, 1), "closer"]
    insults = ["loser", "worthless", "grumblak", "grumbleth", "grumblo"]
    rows = [(None, "loser"), (1000, None)]
    labels = [(None, 1), (1000, None), (2000, 1)]
    for n in range(400):
        words = rng.choices(vocabulary, k=40) + [rng.choice(insults)] * (n % 5 == 0)
        rows += [(n, " ".join(words))] * (1 + n % 2)
        labels += [(n, int(n % 5 == 0))] * 2
    for n in range(400, 420):
        rows.append((n, f"loser rhubarb trombone {vocabulary[n - 400]}"))
        labels.append((n, 1))
    labels_df = spark.createDataFrame(labels, ["doc_id", "toxic"])
    model = train_toxicity(documents(spark, rows), labels_df)
    assert set(model.strengths) == {"loser", "worthless", "grumbl+"}
    assert model.innocent == {"closer"}
    unseen_df = documents(spark, ["grumblix", "worthles", "rhubarb trombone", "closer"])
    predicted = collect_sorted_rows(
        score_toxicity(unseen_df, model).select("doc_id", "predicted")
    )
    assert predicted == [(0, 1), (1, 1), (2, 0), (3, 0)]


def test_training_examples_are_deduplicated_by_id_and_text(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "b"),
        (4, None),
        (5, ""),
        (6, "c"),
        (6, "c"),
    ]
    rows += [(7, "d"), (8, "e"), (9, "d"), (None, "f")]
    labels = [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
        (6, 0),
        (7, 0),
        (7, 1),
        (8, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    examples_df = toxicity_training._build_examples(
        documents(spark, rows), labels_df, 100
    )
    hash_matched_df = examples_df.filter("example = xxhash64(text)").drop("example")
    assert collect_sorted_rows(hash_matched_df) == [
        ("", True),
        ("a", False),
        ("b", True),
        ("c", False),
        ("d", True),
    ]


def test_unique_examples_are_selected_without_shuffling_text(spark, capsys):
    docs_df = documents(spark, [generate_text(20, seed % 40) for seed in range(41)])
    labels_df = spark.range(41).selectExpr("id AS doc_id", "id % 2 AS toxic")
    examples_df = toxicity_training._build_examples(docs_df, labels_df, 100)
    assert len(examples_df.collect()) == 40
    examples_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out
    )
    assert max(map(int, shuffle_row_counts)) == 2


def train_toxicity_model(spark, toxic, clean, **kwargs):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels_df = spark.createDataFrame(labels, ["doc_id", "toxic"])
    return train_toxicity(documents(spark, toxic + clean), labels_df, **kwargs)


def generate_training_texts(count, seed, suffix=""):
    rng = random.Random(seed)
    vocabulary = corpus.generate_words(300, 1)
    return [" ".join([*rng.choices(vocabulary, k=40), suffix]) for _ in range(count)]


def test_near_duplicates_of_long_toxic_text_do_not_displace_terms(spark):
    near_duplicates = [
        f"{generate_text(6_000, 2)} loser {word}"
        for word in corpus.generate_words(60, 3)
    ]
    # This term has enough evidence only if the one near-duplicate containing it is counted.
    near_duplicates[17] += " grumblak"
    other_toxic = (
        generate_training_texts(9, 4, "loser")
        + generate_training_texts(9, 5, "worthless")
        + generate_training_texts(2, 6, "grumblak")
    )
    model = train_toxicity_model(
        spark, near_duplicates + other_toxic, generate_training_texts(100, 7)
    )
    assert set(model.strengths) == {"loser", "worthless", "grumblak"}


def test_term_is_learned_despite_many_higher_ranked_candidates(spark):
    rng = random.Random(2)
    noise_words = corpus.generate_words(6_000, 2)
    permuted_texts = [
        " ".join(["loser", *rng.sample(noise_words, len(noise_words))])
        for _ in range(5)
    ]
    toxic = (
        permuted_texts
        + generate_training_texts(9, 4, "loser")
        + generate_training_texts(4, 5, "worthless")
    )
    assert set(
        train_toxicity_model(spark, toxic, generate_training_texts(100, 7)).strengths
    ) == {"loser", "worthless"}


def test_training_collects_only_aggregates_and_is_independent_of_task_count(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    collected_row_counts = []

    def spy_collect(df):
        rows = original_collect(df)
        collected_row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    # Single-task and multi-task fits agree after every iteration, so a few iterations suffice.
    monkeypatch.setattr(toxicity_training, "_FIT_ROUNDS", 5)
    toxic = generate_training_texts(60, 4, "loser") + generate_training_texts(
        60, 5, "worthless loser"
    )
    clean = generate_training_texts(200, 6) + generate_training_texts(
        10, 7, 'he wrote "loser"'
    )
    model = train_toxicity_model(spark, toxic, clean)
    assert set(model.strengths) == {"loser", "worthless"}
    assert max(collected_row_counts) <= 4
    assert train_toxicity_model(spark, toxic, clean, task_uses=50) == model
    assert max(collected_row_counts) <= 4


def test_single_ambiguous_word_is_not_flagged_even_when_repeated(spark):
    rng = random.Random(1)
    vocabulary = corpus.generate_words(300, 1)
    word_forms = [f"grumbl{suffix}" for suffix in ("ak", "eth", "o", "ix", "ur")]
    toxic = [rng.sample(word_forms, 3) for _ in range(60)] + [
        ["worthless", "scum"]
    ] * 30
    clean = (
        [[word_forms[n % 4]] for n in range(24)]
        + [["worthy"], ["worthier"]] * 4
        + [[]] * 300
    )
    texts = [
        " ".join(rng.choices(vocabulary, k=40) + extra_words)
        for extra_words in toxic + clean
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    labels_df = spark.createDataFrame(labels, ["doc_id", "toxic"])
    model = train_toxicity(documents(spark, texts), labels_df)
    unseen_texts = [
        "grumblur",
        "grumblur grumblur",
        "grumblur grumblo grumblak",
        "worthless worthless",
    ]
    scored = collect_sorted_rows(
        score_toxicity(documents(spark, unseen_texts), model).select(
            "doc_id", "predicted"
        )
    )
    assert scored == [(0, 0), (1, 0), (2, 1), (3, 1)]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 1), (1, 0)]])
def test_model_with_insufficient_labels_drops_no_rows(spark, labels):
    docs_df = documents(spark, ["one text", "another text"])
    model = train_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(docs_df, model).count() == 2
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_held_out_precision_and_recall_meet_threshold(spark):
    true_labels = {row["doc_id"]: row["toxic"] for row in read_sample_rows("labels")}
    scored = queries.toxicity_scores(spark, SAMPLE_DIR).collect()
    outcomes = [
        (row.predicted, true_labels.get(row.doc_id)) for row in scored if row.held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert len(scored) == len(read_sample_rows("documents"))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((1, 0)))


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df, labels_df = (
        read_table(spark, SAMPLE_DIR, name) for name in ("documents", "labels")
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    flipped_df = labels_df.withColumn("toxic", flipped_label)
    assert queries.fit_toxicity_model(
        docs_df, flipped_df
    ) == queries.fit_toxicity_model(docs_df, labels_df)
