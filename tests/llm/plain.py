"""Simple, unoptimised reference implementations of the operators."""

import math
import re
from collections import Counter

Row = tuple[int | None, str | None]


def deduplicate_and_sort(rows: list[Row]) -> list[Row]:
    """Return the distinct rows sorted by document ID, nulls last."""
    return sorted(set(rows), key=lambda row: math.inf if row[0] is None else row[0])


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def probability_jaccard(left: str, right: str, shingle_size: int) -> float:
    def compute_shingle_weights(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        counts = Counter(tuple(words[start : start + shingle_size]) for start in starts)
        return Counter({shingle: 1 + math.log(n) for shingle, n in counts.items()})

    x = compute_shingle_weights(left)
    y = compute_shingle_weights(right)
    union = x.keys() | y.keys()
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in union)
        for i in x.keys() & y.keys()
    )


def best_segments(
    scores: list[float], start: int = 0, end: int | None = None
) -> list[tuple]:
    """Find the segment with the maximum positive sum, then recurse on either side of it."""
    end = len(scores) if end is None else end
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    max_sum, a, b = max(((sum(scores[a:b]), a, b) for a, b in spans), default=(0, 0, 0))
    if max_sum <= 0:
        return []
    return [*best_segments(scores, start, a), (a, b), *best_segments(scores, b, end)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_metrics(text: str | None) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def deduplicate_bytes(
    rows: list[Row], width: int
) -> dict[int | None, tuple[bytes, list[tuple]]]:
    """Remove previously seen byte windows; return the remaining bytes and removed spans per ID."""
    seen, result = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = retained_bytes, [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ]
    return result


def deduplicate_lines(
    rows: list[Row], max_edits: int, min_length: int
) -> dict[int | None, tuple]:
    """Return the deduplicated text and the exact and near-duplicate line counts per document ID."""

    def is_near_duplicate(line: str, other: str) -> bool:
        shorter_len, longer_len = sorted(map(len, (line, other)))
        is_candidate = (
            shorter_len >= min_length and longer_len - shorter_len <= max_edits
        )
        return is_candidate and edit_distance(line, other) <= max_edits

    seen, result = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in (text or "").split("\n"):
            if not split_on_whitespace(line):
                retained_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        result[doc_id] = (
            None if text is None else "\n".join(retained_lines),
            n_exact,
            n_near,
        )
    return result


def cluster_near_duplicates(
    rows: list[Row], threshold: float
) -> dict[int | None, int | None]:
    """Map each document ID to the smallest ID in its connected component of near-duplicates."""
    rows = deduplicate_and_sort(rows)
    components = list(range(len(rows)))
    for i, (_, text) in enumerate(rows):
        for j, (_, other_text) in enumerate(rows[:i]):
            low, high = sorted((components[j], components[i]))
            left, right = text or "", other_text or ""
            if low != high and (
                left == right or probability_jaccard(left, right, 5) >= threshold - 1e-9
            ):
                components = [
                    low if component == high else component for component in components
                ]
    return {
        doc_id: rows[component][0] for (doc_id, _), component in zip(rows, components)
    }
