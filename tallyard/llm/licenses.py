"""Licence scanning with a positional inverted index of the templates' rarest words.

For each template, the index stores the positions of the words with the highest inverse document
frequency (IDF) in the corpus. Each indexed word in a document votes for the template start position
it implies. Positions with enough votes become candidates, which are verified against the
template's key phrases. Matching runs per row using built-in Spark functions, so no text is
shuffled and documents are matched independently.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import ascii_lower, pack_row, unpack_row, sanitised_text
from tallyard.llm.license_templates import TEMPLATES, Template
from tallyard.operators.evaluation import with_column_once
from tallyard.operators.reshape import typed_literal

# Every ASCII character except digits and lowercase letters is a word separator.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A vote is encoded as one integer: template index * stride + stride // 2 + start position.
_VOTE_STRIDE = 2**34

_INDEX_ENTRY_TYPE = (
    "struct<label: string, length: int, slack: int, votes_needed: int, "
    "key_phrases: array<string>, shares: map<string, double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    indexed_words: int = 4,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches sorted by position.

    Each match has its start `word` (0-based), the `template` index in `templates`, its `label`,
    and a `score` between 0 and 1 that increases with template length and coverage, the
    IDF-weighted fraction of template words found. A notice must reach `min_coverage` to match.

    Null or empty texts have no words and no matches. Texts are never truncated. Rows are matched
    independently, so null ids and duplicate rows pass through. Empty input returns no rows.
    """
    idf = inverse_document_frequencies(
        docs, {w for t in templates for w in tokenize_template(t.text)}
    )
    entries, postings = _build_inverted_index(templates, idf, indexed_words)

    def get_entry(vote: Column) -> Column:
        return entries[_decode_template_index(vote)]

    rows = pack_row(docs, ["n_words", "licenses"], sanitised_text().alias("text"))
    rows = with_column_once(rows, "words", _tokenize_column(F.col("text")))
    rows = with_column_once(rows, "votes", _collect_votes(F.col("words"), postings))
    votes = F.col("votes")
    candidates = F.col("agreed")

    def has_enough_votes(vote: Column, index: Column) -> Column:
        last_required_vote = F.get(votes, index + get_entry(vote)["votes_needed"] - 1)
        return last_required_vote - vote <= get_entry(vote)["slack"]

    def is_distinct_candidate(vote: Column, index: Column) -> Column:
        return (index == 0) | (
            vote - F.get(candidates, index - 1) > get_entry(vote)["slack"]
        )

    rows = with_column_once(rows, "agreed", F.filter(votes, has_enough_votes))
    matches = F.transform(
        F.filter(candidates, is_distinct_candidate),
        lambda vote: _verify_match(F.col("words"), vote, get_entry(vote), min_coverage),
    )
    rows = with_column_once(rows, "licenses", F.sort_array(F.array_compact(matches)))
    return unpack_row(rows, F.size("words").cast("long").alias("n_words"), "licenses")


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Return the smoothed IDF of each word in `vocabulary`, computed over all documents."""
    # The empty string is never a token, so it serves as a sentinel for counting documents.
    vocabulary_array = typed_literal(sorted(vocabulary), "array<string>")
    doc_words = F.array_append(
        F.array_intersect(_tokenize_column(sanitised_text()), vocabulary_array), ""
    )
    counts = dict(
        docs.select(F.explode(doc_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = counts.get("", 0)
    return {
        word: 1 + math.log((n_docs + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def tokenize_template(text: str) -> list[str]:
    """Tokenize a template using the same rules as for documents."""
    return [
        word for word in re.split(SEPARATORS, text.encode().lower().decode()) if word
    ]


def _tokenize_column(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def _build_inverted_index(
    templates: Sequence[Template], idf: Mapping[str, float], indexed_words: int
) -> tuple[Column, dict[str, list[int]]]:
    """Return one `_INDEX_ENTRY_TYPE` struct per template and a postings list per indexed word.

    Each posting is the encoded vote for an occurrence of the word at document position 0.
    """
    entries, postings = [], defaultdict(list)
    for template_index, template in enumerate(templates):
        words = tokenize_template(template.text)
        if not words:
            raise ValueError(f"The template for {template.label} has no words.")
        distinct_words = sorted(
            set(words), key=lambda word: (-idf[word], -len(word), word)
        )
        rarest_words = distinct_words[:indexed_words]
        for word in rarest_words:
            postings[word].append(
                template_index * _VOTE_STRIDE + _VOTE_STRIDE // 2 - words.index(word)
            )
        is_notice = bool(template.key_phrases)
        phrases = template.key_phrases or (template.text,)
        total_idf = sum(idf[word] for word in distinct_words)
        entries.append(
            {
                "label": template.label,
                "length": len(words),
                "slack": len(words) // 5 if is_notice else 0,
                "votes_needed": (
                    math.ceil(len(rarest_words) / 2) if is_notice else len(rarest_words)
                ),
                "key_phrases": [
                    f" {' '.join(tokenize_template(phrase))} " for phrase in phrases
                ],
                "shares": {word: idf[word] / total_idf for word in distinct_words},
            }
        )
    return typed_literal(entries, f"array<{_INDEX_ENTRY_TYPE}>"), postings


def _collect_votes(words: Column, postings: Mapping[str, list[int]]) -> Column:
    """Return the votes of all indexed words, sorted so votes for the same match are adjacent."""
    postings_map = typed_literal(postings, "map<string, array<bigint>>")

    def get_word_votes(word: Column, position: Column) -> Column:
        return F.when(
            word.isin(*postings),
            F.transform(postings_map[word], lambda vote: vote + position),
        )

    return F.sort_array(F.flatten(F.array_compact(F.transform(words, get_word_votes))))


def _decode_template_index(vote: Column) -> Column:
    return F.floor(vote / _VOTE_STRIDE).cast("int")


def _verify_match(
    words: Column, vote: Column, entry: Column, min_coverage: float
) -> Column:
    """Return the match for a vote, or null if it fails the key phrase or coverage check."""
    start = vote % _VOTE_STRIDE - _VOTE_STRIDE // 2
    passage_start = F.greatest(start - entry["slack"], F.lit(0))
    passage = F.slice(
        words,
        passage_start + 1,
        start + entry["length"] + entry["slack"] - passage_start,
    )
    padded_text = F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" "))
    coverage = F.aggregate(
        F.array_intersect(passage, F.map_keys(entry["shares"])),
        F.lit(0.0),
        lambda acc, word: acc + entry["shares"][word],
    )
    match = F.struct(
        F.greatest(start, F.lit(0)).alias("word"),
        _decode_template_index(vote).alias("template"),
        entry["label"].alias("label"),
        F.round(coverage * entry["length"] / (entry["length"] + 2), 6).alias("score"),
    )
    has_key_phrases = F.forall(
        entry["key_phrases"], lambda phrase: padded_text.contains(phrase)
    )
    return F.when(has_key_phrases & (F.round(coverage, 9) >= min_coverage), match)
