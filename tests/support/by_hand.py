"""Pure-Python reference implementations that compute the expected output of each report.

Each function is named after its query, takes the input tables and yields the expected rows. Python
orders strings by code point, which matches UTF-8 byte order.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import hypot, log, log2
from statistics import correlation, linear_regression

from tests.support import plain
from tests.support.plain import bucket, tokenize, words

EXPECTED = {}


def expected(query):
    EXPECTED[query.__name__] = query
    return query


def count_by_key(pairs):
    """Group (key, item) pairs by key and return a Counter of items for each key."""
    counters = defaultdict(Counter)
    for key, item in pairs:
        counters[key][item] += 1
    return counters


def rank_by_score(scores, limit=None):
    """Return (rank, item, score) tuples by descending score (to six decimals), breaking ties by item."""
    ranked = sorted(scores, key=lambda item: (-round(scores[item], 6), item))[:limit]
    return [(rank, item, scores[item]) for rank, item in enumerate(ranked, 1)]


def get_top_item(scores):
    return rank_by_score(scores)[0][1] if scores else None


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0, tzinfo=None)


class InputTables:
    """The input tables and the precomputed aggregates shared by several reports."""

    def __init__(self, data_dir):
        self.rows = lambda name: plain.read_rows(data_dir, name)
        self.lines, self.files = self.rows("text_lines"), self.rows("text_files")
        self.messages = set(self.rows("line_feed"))
        self.source_of = defaultdict(
            lambda: None, {file[0]: file[2] for file in self.files}
        )
        self.occurrences = [
            (file, word) for file, _, line in self.lines for word in words(line)
        ]
        self.counts = Counter(word for _, word in self.occurrences)
        self.token_counts = Counter(
            token for *_, line in self.lines for token in tokenize(line)
        )
        self.by_file = count_by_key(self.occurrences)
        self.by_word = count_by_key((word, file) for file, word in self.occurrences)
        self.by_bucket = count_by_key(
            (bucket(word), word) for _, word in self.occurrences
        )
        self.by_source = count_by_key(
            (self.source_of[file], word) for file, word in self.occurrences
        )
        self.n_files = len({file for file, _, _ in self.lines})

    def word_list(self, name):
        return {
            entry for list_name, entry in self.rows("word_lists") if list_name == name
        } - {None}

    def words_of(self, files):
        return Counter(word for file, word in self.occurrences if file in files)


@expected
def top_words_per_letter(tables):
    for letter, counts in tables.by_bucket.items():
        yield from (
            (letter, w, rank, n, n / counts.total())
            for rank, w, n in rank_by_score(counts, 20)
        )


@expected
def rank_frequency(tables):
    ranked = rank_by_score(tables.counts)
    for (rank, word, cnt), running_total in zip(
        ranked, accumulate(n for *_, n in ranked), strict=True
    ):
        yield word, cnt, rank, running_total, running_total / tables.counts.total()


@expected
def frequency_spectrum(tables):
    for letter, counts in tables.by_bucket.items():
        for cnt, n_words in Counter(counts.values()).items():
            tail_counts = [n for n in counts.values() if n >= cnt]
            yield letter, cnt, n_words, len(tail_counts), sum(tail_counts)


@expected
def top_content_words(tables):
    stop_words = {entry.lower() for entry in tables.word_list("stop")}
    for source, counts in tables.by_source.items():
        content_counts = {
            word: cnt for word, cnt in counts.items() if word.lower() not in stop_words
        }
        yield from (
            (source, word, rank, cnt)
            for rank, word, cnt in rank_by_score(content_counts, 25)
        )


@expected
def prefix_completions(tables):
    prefixes = (
        (w[:n], w) for _, w in tables.occurrences for n in range(1, min(4, len(w)) + 1)
    )
    for prefix, counts in count_by_key(prefixes).items():
        yield prefix, len(counts), counts.total(), [
            word for _, word, _ in rank_by_score(counts, 5)
        ]


@expected
def vocabulary_growth(tables):
    cumulative = Counter()
    for day, files in sorted(
        count_by_key((file[3].date(), file[0]) for file in tables.files).items()
    ):
        counts = tables.words_of(files)
        n_new = len(counts.keys() - cumulative.keys())
        cumulative += counts
        yield day, counts.total(), len(counts), n_new, cumulative.total(), len(
            cumulative
        )


@expected
def trending_words(tables):
    daily = dict(
        count_by_key(
            (m[3].date(), word) for m in tables.messages if m[3] for word in words(m[5])
        )
    )
    for day, counts in daily.items():
        prior = sum(
            (daily.get(day - timedelta(n), Counter()) for n in range(1, 8)), Counter()
        )
        scores = {
            word: 7 * (cnt + 1) / (prior[word] + 7) for word, cnt in counts.items()
        }
        yield from (
            (day, w, rank, counts[w], prior[w], s)
            for rank, w, s in rank_by_score(scores, 10)
        )


@expected
def file_vocabulary_profile(tables):
    for file, lines in count_by_key(
        (file, line) for file, _, line in tables.lines
    ).items():
        counts = list(tables.by_file[file].values())
        entropy = (
            sum(n / sum(counts) * log2(sum(counts) / n) for n in counts)
            if counts
            else None
        )
        n_tokens = sum(len(tokenize(line)) for line in lines.elements())
        yield file, lines.total(), n_tokens, sum(counts), len(counts), counts.count(
            1
        ), entropy


@expected
def word_dispersion(tables):
    weights = {
        file: counts.total() / tables.counts.total()
        for file, counts in tables.by_file.items()
    }
    for word, files in tables.by_word.items():
        deviations = (
            abs(weight - files[file] / files.total())
            for file, weight in weights.items()
        )
        yield word, files.total(), len(files), max(files.values()), sum(deviations) / 2


@expected
def folder_rollup(tables):
    folders = (
        (path[: m.end()], n)
        for n, path, *_ in tables.files
        for m in re.finditer("/", path)
    )
    for folder, files in count_by_key(folders).items():
        counts = tables.words_of(files)
        yield folder, len(files), counts.total(), len(counts), get_top_item(counts)


@expected
def source_letter_cube(tables):
    groups = defaultdict(list)
    for file, word in tables.occurrences:
        source = tables.source_of[file]
        letter = bucket(word)
        groups["source_letter", source, letter].append((word, file))
        groups["source", source, None].append((word, file))
        groups["letter", None, letter].append((word, file))
        groups["total", None, None].append((word, file))
    for key, rows in groups.items():
        yield *key, len(rows), *(len(set(column)) for column in zip(*rows, strict=True))


@expected
def source_keyness(tables):
    for source, counts in tables.by_source.items():
        share = Fraction(counts.total(), tables.counts.total())
        scores = {}
        for word, cnt in counts.items():
            total = tables.counts[word]
            if cnt > total * share:
                cells = ((cnt, share), (total - cnt, 1 - share))
                scores[word] = 2 * sum(n * log(n / (total * p)) for n, p in cells if n)
        for rank, word, score in rank_by_score(scores, 20):
            yield source, word, rank, counts[word], tables.counts[word] - counts[
                word
            ], score


@expected
def source_similarity(tables):
    for sources in combinations(sorted(tables.by_source.keys() - {None}), 2):
        a, b = (tables.by_source[source] for source in sources)
        n_shared = len(a & b)
        cosine = (
            sum(a[word] * b[word] for word in a)
            / hypot(*a.values())
            / hypot(*b.values())
        )
        yield *sources, n_shared, len(a) - n_shared, len(b) - n_shared, n_shared / len(
            a | b
        ), cosine


@expected
def inverted_index(tables):
    for word, files in tables.by_word.items():
        for start in range(0, len(files), 128):
            block = sorted(files)[start : start + 128]
            yield word, start // 128, bucket(word), block, [
                files[file] for file in block
            ]


@expected
def file_keywords(tables):
    for file, counts in tables.by_file.items():
        scores = {
            word: cnt * log(tables.n_files / len(tables.by_word[word]))
            for word, cnt in counts.items()
        }
        for rank, word, score in rank_by_score(scores, 5):
            yield file, word, rank, counts[word], len(tables.by_word[word]), score


@expected
def ranked_search(tables):
    by_file = count_by_key(
        (file, token) for file, _, line in tables.lines for token in tokenize(line)
    )
    avg_length = tables.token_counts.total() / tables.n_files
    for search_id, terms in tables.rows("saved_searches"):
        scores = Counter()
        for term in set(tokenize(terms)):
            matches = {
                file: counts for file, counts in by_file.items() if term in counts
            }
            idf = log(1 + (tables.n_files - len(matches) + 0.5) / (len(matches) + 0.5))
            for file, counts in matches.items():
                length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_length)
                scores[file] += idf * 2.2 * counts[term] / (counts[term] + length_norm)
        yield from (
            (search_id, file, rank, score)
            for rank, file, score in rank_by_score(scores, 10)
        )


@expected
def phrase_search(tables):
    for file, lines in count_by_key(
        (file, (offset, line)) for file, offset, line in tables.lines
    ).items():
        offset_tokens = [
            (offset, token)
            for offset, line in sorted(lines)
            for token in tokenize(line)
        ]
        tokens = [token for _, token in offset_tokens]
        for search_id, terms in tables.rows("saved_searches"):
            phrase = tokenize(terms)
            starts = [
                n
                for n in range(len(tokens))
                if phrase and tokens[n : n + len(phrase)] == phrase
            ]
            if starts:
                yield search_id, file, len(starts), offset_tokens[starts[0]][0]


@expected
def watch_list_counts(tables):
    for entry in tables.word_list("watch"):
        files = [file for file, _, line in tables.lines if entry in tokenize(line)]
        yield entry, tables.token_counts[entry], len(files), len(set(files))


@expected
def concordance(tables):
    watch_list = tables.word_list("watch")
    for file, offset, line in set(tables.lines):
        for pos, token in enumerate(tokens := tokenize(line)):
            if token in watch_list:
                contexts = tokens[:pos][-5:], tokens[pos + 1 : pos + 6]
                yield file, offset, pos, token, *map(" ".join, contexts)


@expected
def ngram_counts(tables):
    token_lines = [tuple(tokenize(line)) for *_, line in tables.lines]
    ngrams = Counter(
        x[i : i + n] for x in token_lines for n in (2, 3) for i in range(len(x) - n + 1)
    )
    for ngram, cnt in ngrams.items():
        if cnt > 1 and words(ngram[0]):
            yield " ".join(ngram), len(ngram), bucket(ngram[0]), cnt


@expected
def word_associations(tables):
    pairs = Counter()
    for *_, line in tables.lines:
        for (i, a), (j, b) in combinations(enumerate(tokenize(line)), 2):
            if j - i <= 5 and a != b and words(a) and words(b):
                pairs[min(a, b), max(a, b)] += 1
    marginals = Counter(word for pair in pairs.elements() for word in pair)
    for (a, b), cnt in pairs.items():
        if cnt >= 3:
            yield a, b, cnt, 2 * pairs.total() * cnt / (marginals[a] * marginals[b])


@expected
def frequent_word_sets(tables):
    baskets = [sorted(set(words(line))) for *_, line in tables.lines]
    itemsets = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    min_support = max(5, len(tables.lines) / 5000)
    return [
        (" ".join(items), len(items), n)
        for items, n in itemsets.items()
        if n >= min_support
    ]


@expected
def normalized_counts(tables):
    def normalize(token):
        symbols = (char for char in token if unicodedata.category(char)[0] not in "LMN")
        return token.strip("".join(symbols)).lower()

    for term, spellings in count_by_key(
        (normalize(x), x) for x in tables.token_counts.elements()
    ).items():
        if words(term):
            yield term, spellings.total(), len(spellings), get_top_item(spellings)


@expected
def spelling_suggestions(tables):
    lexicon = tables.word_list("lexicon")
    for word in tables.counts.keys() - lexicon:
        if re.fullmatch("[a-z]+", word):
            candidates = {
                e: tables.token_counts[e]
                for e in lexicon
                if plain.is_one_edit_apart(word, e)
            }
            yield word, tables.counts[word], len(candidates), get_top_item(candidates)


@expected
def spelling_families(tables):
    pairs = combinations((word for word in tables.counts if len(word) >= 7), 2)
    edges = [pair for pair in pairs if plain.is_one_edit_apart(*pair)]
    for family in plain.components([*edges, *zip(tables.counts, tables.counts)]):
        counts = Counter({word: tables.counts[word] for word in family})
        yield from (
            (w, n, get_top_item(counts), len(family), counts.total())
            for w, n in counts.items()
        )


@expected
def token_table(tables):
    for file, offset, line in set(tables.lines):
        for pos, token in enumerate(tokenize(line)):
            yield file, offset, pos, token, bucket(token) if words(token) else None


@expected
def initial_histogram(tables):
    for initial, counts in count_by_key(
        (x[0].lower()[0], x) for x in tables.token_counts.elements()
    ).items():
        letter = bucket(initial) if words(initial) else None
        n = counts.total()
        yield initial, letter, n, len(counts), max(
            counts.values()
        ), n / tables.token_counts.total()


@expected
def cross_table_counts(tables):
    other_tables = map(tables.rows, ("documents", "conversations"))
    table_counts = [
        tables.counts,
        *(plain.count(row[1] for row in rows) for rows in other_tables),
    ]
    for word, cnt in sum(table_counts, Counter()).items():
        yield word, bucket(word), *(counts[word] for counts in table_counts), cnt


@expected
def stored_result_audit(tables):
    line_pattern = re.compile("([m-qM-Q][^ \t\n\r\f]*)\t[1-9][0-9]{0,17}")
    for run_id, _, _, status in tables.rows("stored_runs"):
        lines = sorted(
            row[1:] for row in tables.rows("stored_lines") if row[0] == run_id
        )
        valid = [
            (n, m[1])
            for n, _, line in lines
            if (m := line_pattern.fullmatch(line or ""))
        ]
        violations = (
            len(lines) - len(valid),
            sum(file_no != bucket(word) for file_no, word in valid),
            sum(a[0] == b[0] and b < a for a, b in pairwise(valid)),
            len(valid) - len({word for _, word in valid}),
        )
        yield run_id, len(lines), *violations, status == 0 and not any(violations)


@expected
def approx_line_quantiles(tables):
    source_lengths = (
        (tables.source_of[file], len(tokenize(line))) for file, _, line in tables.lines
    )
    for source, histogram in count_by_key(source_lengths).items():
        lengths = sorted(histogram.elements())
        quantiles = (
            lengths[(percent * len(lengths) - 1) // 100] for percent in (50, 90, 99)
        )
        yield source, len(lengths), lengths[-1], *quantiles


@expected
def zipf_fit(tables):
    for source, counts in tables.by_source.items():
        x, y = zip(
            *((log(rank), log(cnt)) for rank, _, cnt in rank_by_score(counts)),
            strict=True,
        )
        fit = (
            (*linear_regression(x, y), correlation(x, y) ** 2)
            if y[0] > y[-1]
            else (None,) * 3
        )
        yield source, len(counts), *fit


@expected
def next_token_model(tables):
    bigrams = [pair for *_, line in tables.lines for pair in pairwise(tokenize(line))]
    continuations = Counter(b for _, b in set(bigrams))
    discount = Fraction(3, 4)
    for word, next_counts in count_by_key(bigrams).items():
        backoff = discount * len(next_counts) / continuations.total()
        weights = {
            b: cnt - discount + backoff * continuations[b]
            for b, cnt in next_counts.items()
        }
        for rank, next_token, weight in (
            rank_by_score(weights, 3) if words(word) else ()
        ):
            yield word, next_token, rank, float(weight / next_counts.total())


@expected
def topic_classifier(tables):
    training = count_by_key(
        (topic, file) for file, *_, topic in tables.files if topic is not None
    )
    by_topic = {topic: tables.words_of(files) for topic, files in training.items()}
    vocab = set().union(*by_topic.values())
    n_training = sum(map(len, training.values()))
    for file in (file for file, *_, topic in tables.files if topic is None):
        scores, tokens = {}, [
            word for word in tables.by_file[file].elements() if word in vocab
        ]
        for topic, counts in by_topic.items():
            likelihoods = (
                (counts[word] + 0.1) / (counts.total() + 0.1 * len(vocab))
                for word in tokens
            )
            scores[topic] = log(len(training[topic]) / n_training) + sum(
                map(log, likelihoods)
            )
        yield file, *rank_by_score(scores)[0][1:]


@expected
def stream_sliding_top_words(tables):
    hourly_words = [
        (truncate_to_hour(m[3]), word)
        for m in tables.messages
        if m[3]
        for word in words(m[5])
    ]
    windowed_words = (
        ((h - timedelta(hours=n), bucket(w)), w)
        for h, w in hourly_words
        for n in range(6)
    )
    for window_key, counts in count_by_key(windowed_words).items():
        yield from (
            (*window_key, word, rank, cnt)
            for rank, word, cnt in rank_by_score(counts, 3)
        )


@expected
def stream_new_words(tables):
    seen = set(tables.counts)
    for message_id, _, source, _, arrival_time, line in sorted(
        tables.messages, key=lambda m: (m[4], m[0])
    ):
        for word in set(words(line)) - seen:
            seen.add(word)
            yield word, message_id, arrival_time.replace(tzinfo=None), source


@expected
def stream_watch_alerts(tables):
    watch_list = tables.word_list("watch")
    hits = [
        (m[3], x)
        for m in tables.messages
        if m[3]
        for x in tokenize(m[5])
        if x in watch_list
    ]
    for key, times in count_by_key(
        ((truncate_to_hour(ts), entry), ts) for ts, entry in hits
    ).items():
        if times.total() >= 3:
            yield *key, times.total(), sorted(times.elements())[2].replace(tzinfo=None)


@expected
def result_history_job(tables):
    line_pattern = re.compile("([m-qM-Q][^ \t\n\r\f]*)\t([1-9][0-9]{0,17})")
    counts_by_run = defaultdict(Counter)
    history = []
    current = defaultdict(dict)
    for run_id, _, _, line in tables.rows("stored_lines"):
        if match := line_pattern.fullmatch(line or ""):
            counts_by_run[run_id][match[1]] += int(match[2])
    for run_id, corpus, run_time, status in sorted(
        tables.rows("stored_runs"), key=lambda r: (r[2], r[0])
    ):
        if status == 0:
            version = (run_id, run_time.replace(tzinfo=None))
            entries = counts_by_run[run_id].items()
            for entry in current[corpus].keys() - entries:
                current[corpus].pop(entry)[-2:] = version
            for entry in entries - current[corpus].keys():
                history.append([corpus, *entry, *version, None, None])
                current[corpus][entry] = history[-1]
    return history
