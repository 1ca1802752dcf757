"""Test that quality metrics match a Python reference and the rules filter out low-quality text."""

import base64
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from scrapledger.llm import queries, recipe
from scrapledger.llm.vocabulary import resolve_vocabulary_path
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    read_texts,
    with_clashing_columns,
    words_of,
)

# Synthetic test data: the same passage in several languages, as language -> (script, text).
SAMPLE_TEXTS = {
    "en": (
        "latin",
        "Old cars are taken apart in yards outside the town, where workers drain the fluids, "
        "remove the batteries and sort whatever can be sold again. The rest is shredded, and "
        "magnets pull the steel from a stream of plastic, glass and cloth.",
    ),
    "de": (
        "latin",
        "Alte Autos werden vor der Stadt zerlegt. Dort lassen Arbeiter die Flüssigkeiten ab, "
        "bauen die Batterien aus und sortieren, was sich noch verkaufen lässt. Der Rest wird "
        "zerkleinert, und Magnete ziehen den Stahl aus einem Strom von Kunststoff und Glas.",
    ),
    "ru": (
        "cyrillic",
        "Старые машины разбирают за городом, где рабочие сливают жидкости, снимают аккумуляторы "
        "и отбирают всё, что ещё можно продать. Остальное измельчают, а магниты вытягивают "
        "сталь из потока пластика, стекла и ткани.",
    ),
    "el": (
        "greek",
        "Τα παλιά αυτοκίνητα διαλύονται έξω από την πόλη, όπου οι εργάτες αδειάζουν τα υγρά, "
        "βγάζουν τις μπαταρίες και ξεχωρίζουν ό,τι μπορεί να πουληθεί ξανά.",
    ),
    "ar": (
        "arabic",
        "تفكك السيارات القديمة خارج المدينة حيث يفرغ العمال السوائل وينزعون البطاريات ويفرزون "
        "كل ما يمكن بيعه مرة أخرى ثم يقطع الباقي وتسحب المغانط الحديد منه.",
    ),
    "ko": (
        "hangul",
        "낡은 자동차는 도시 외곽에서 분해된다. 작업자들은 액체를 빼내고 배터리를 떼어 "
        "낸 뒤 다시 팔 수 있는 부품을 골라낸다. 나머지는 잘게 부수고 자석으로 강철을 "
        "분리한다.",
    ),
    "zh": (
        "cjk",
        "旧车 在城外 被拆解， 工人 排空 液体， 取出 电池， 并挑出 还能 出售的 零件。 "
        "其余部分 被粉碎， 磁铁 从塑料 和玻璃中 吸出 钢材。",
    ),
    "hi": (
        "other",
        "पुरानी गाड़ियाँ शहर के बाहर खोली जाती हैं, जहाँ मज़दूर तेल निकालते हैं, बैटरी हटाते "
        "हैं और बिकने लायक पुर्ज़े छाँटते हैं।",
    ),
}


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def assess(spark, rows):
    return recipe.with_quality_metrics(
        make_df(spark, "lang string, text string", rows).coalesce(1)
    ).collect()


def test_fertility_quality(spark, corpus):
    result = queries.fertility_quality(spark, corpus).toArrow()
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in read_texts(corpus).items()
    ]
    assert_same_rows(result.select(range(7)), expected)
    for row in result.to_pylist():
        assert row["kept"] == (row["rejected_for"] is None)
        assert row["base_failed"] == (row["rejected_for"] == "base_rules")
        assert (row["chars_per_token"] is None) == (row["n_words"] == 0)


def test_byte_fallback_and_entropy_match_full_text_encoding(spark):
    model = SentencePieceProcessor(model_file=resolve_vocabulary_path(recipe.PIECE_BPE))
    for row in assess(
        spark, [(lang, text) for lang, (_, text) in SAMPLE_TEXTS.items()]
    ):
        pieces = model.encode(row.text)
        equal_pairs = sum(n * (n - 1) for n in Counter(pieces).values())
        entropy = math.log2((len(pieces) * (len(pieces) - 1) + 1) / (equal_pairs + 1))
        assert row.byte_fallback_share == sum(map(model.is_byte, pieces)) / len(pieces)
        assert row.token_entropy == pytest.approx(entropy)


def test_keeps_prose_in_every_script_regardless_of_language_label(spark):
    rows = [
        (label, text)
        for lang, (_, text) in SAMPLE_TEXTS.items()
        for label in (lang, "en", None)
    ]
    expected = [(script, None) for script, _ in SAMPLE_TEXTS.values() for _ in range(3)]
    assert [(row.script, row.rejected_for) for row in assess(spark, rows)] == expected


def test_rejects_low_quality_text_with_expected_reason(spark):
    # Synthetic text, deliberately corrupted.
    words = f"{SAMPLE_TEXTS['en'][1]} {SAMPLE_TEXTS['de'][1]}".split()
    cases = [
        (
            "chars_per_token",
            " ".join(f"{n * 2654435761 % 2**32:x}q;z" for n in range(200)),
        ),
        (
            "byte_fallback_share",
            " ".join(w + "🚗" * (n % 3 == 0) for n, w in enumerate(words)),
        ),
        ("token_entropy", " | ".join(words)),
        ("base_rules", " ".join(words * 2)),
    ]
    actual = [
        row.rejected_for for row in assess(spark, [("en", text) for _, text in cases])
    ]
    assert actual == [reason for reason, _ in cases]


def test_rules_agree_with_quality_labels(spark, medium_data):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    scored = queries.fertility_quality(spark, medium_data).toPandas().merge(labels)
    keep_rates = scored[~scored.base_failed].groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99
    assert keep_rates[0] < 0.2


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs = documents(spark, [(None, generate_text(1, 80))] * 2)
    docs = with_clashing_columns(docs, "kept", "script", "n_words", "_computed")
    result = recipe.with_quality_metrics(docs).select(
        "doc_id", "n_words", "kept", "_computed"
    )
    assert_same_rows(result, [(None, 80, True, "theirs")] * 2)


def test_chars_per_token_matches_tiktoken_including_very_long_words(spark):
    lines = (
        Path(resolve_vocabulary_path(recipe.MULTILINGUAL_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    samples = [text for _, text in SAMPLE_TEXTS.values()]
    texts = [*samples, "understand" * 400, "".join("".join(samples).split()) * 3]
    texts.append(generate_text(1, 2000).replace(" ", ""))
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        n_tokens = len(encoding.encode_ordinary(" " + " ".join(words)))
        expected.append((doc_id, n_tokens, len("".join(words)) / n_tokens))
    result = recipe.with_quality_metrics(documents(spark, texts))
    assert_same_rows(result.select("doc_id", "n_tokens", "chars_per_token"), expected)
