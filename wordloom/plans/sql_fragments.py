"""Shared pieces of the DuckDB reference SQL that state what the queries return.

DuckDB's regular expressions (RE2) have no look-around, and its ``lower``
maps ``İ`` to a plain ``i`` where Spark (like Python) gives ``i`` plus a
combining dot, so the SQL spells those cases out.
"""

from __future__ import annotations

from wordloom.functions.missing import NULL_MARKERS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


MARKERS = ", ".join(_quote(m) for m in NULL_MARKERS)

# ASCII punctuation as an RE2 class, and white space as Python's str.split sees it.
PUNCT_CLASS = r"[!-/:-@\[-`{-~]"
WS = r"\s\p{Z}\x0B\x1C-\x1F\x85"


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ({MARKERS}))"


def lower_full(expr: str) -> str:
    """Full Unicode lower-casing as Spark does it (İ becomes i plus a combining dot)."""
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


COMPLETE_POSTS = f"SELECT * FROM sentiment_posts WHERE {present('text')} AND {present('sentiment')}"

# One row per distinct complete post with its number of copies.
POST_DOCS = f"""
SELECT post_id, any_value(text) AS text, any_value(sentiment) AS sentiment, count(*) AS copies
FROM ({COMPLETE_POSTS}) GROUP BY post_id"""

# Unigrams and bigrams per document: (doc columns..., term).
def term_rows(source: str, key: str, text: str, bigrams: bool = True) -> str:
    tokens = f"regexp_extract_all({lower_full(text)}, '[\\p{{L}}\\p{{N}}_]{{2,}}')"
    uni = f"SELECT {key}, unnest(t) AS term FROM (SELECT {key}, {tokens} AS t FROM ({source}))"
    if not bigrams:
        return uni
    bi = (f"SELECT {key}, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term "
          f"FROM (SELECT {key}, {tokens} AS t FROM ({source}))")
    return f"{uni} UNION ALL {bi}"


POST_TERM_COUNTS = f"""
SELECT d.post_id, c.term, c.n, d.copies FROM ({POST_DOCS}) d
JOIN (SELECT post_id, term, count(*) AS n FROM ({term_rows(POST_DOCS, 'post_id', 'text')}) GROUP BY ALL) c
USING (post_id)"""

POST_VOCABULARY = f"""
WITH n AS (SELECT count(*) AS n FROM ({COMPLETE_POSTS})),
stats AS (SELECT term, sum(copies) AS df, sum(n * copies) AS total FROM ({POST_TERM_COUNTS}) GROUP BY term),
kept AS (SELECT stats.*, n.n AS n_docs FROM stats, n WHERE df >= 5 AND df <= 0.7 * n.n
         ORDER BY total DESC, term LIMIT 5000)
SELECT term, CAST(df AS BIGINT) AS df, CAST(total AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS "index",
       ln((1.0 + n_docs) / (1.0 + df)) + 1 AS idf
FROM kept"""

POST_TFIDF = f"""
WITH raw AS (
  SELECT c.post_id, c.term, v."index", c.n * v.idf AS w FROM ({POST_TERM_COUNTS}) c JOIN ({POST_VOCABULARY}) v USING (term))
SELECT post_id, term, "index", w / sqrt(sum(w * w) OVER (PARTITION BY post_id)) AS tfidf FROM raw"""

# Lexicon polarity per distinct document of `source` (key, text).
def polarity_sql(source: str, key: str, text: str) -> str:
    return f"""
WITH docs AS (SELECT {key}, {text} AS text FROM ({source})),
toks AS (SELECT {key}, regexp_extract_all({lower_full('text')}, '[\\p{{L}}\\p{{Nd}}'']+|!') AS t
         FROM docs WHERE {present('text')}),
ex AS (SELECT {key}, unnest(t) AS tok, generate_subscripts(t, 1) AS i FROM toks),
ctx AS (SELECT {key}, tok, lag(tok, 1) OVER w AS prev1, lag(tok, 2) OVER w AS prev2, lead(tok, 1) OVER w AS next1
        FROM ex WINDOW w AS (PARTITION BY {key} ORDER BY i)),
neg AS (SELECT DISTINCT word FROM modifier_words WHERE is_negator),
hits AS (
  SELECT c.{key}, c.next1, p.polarity, m.intensity, n1.word IS NOT NULL AS neg1, n2.word IS NOT NULL AS neg2
  FROM ctx c JOIN polarity_lexicon p ON p.word = c.tok AND NOT p.is_modifier
  LEFT JOIN polarity_lexicon m ON m.word = c.prev1 AND m.is_modifier
  LEFT JOIN neg n1 ON n1.word = c.prev1
  LEFT JOIN neg n2 ON n2.word = c.prev2),
vals AS (
  SELECT {key}, greatest(-1.0, least(1.0, polarity * coalesce(intensity, 1.0)
         * CASE WHEN neg1 OR (intensity IS NOT NULL AND neg2) THEN -0.5 ELSE 1.0 END
         * CASE WHEN next1 = '!' THEN 1.25 ELSE 1.0 END)) AS v
  FROM hits),
agg AS (SELECT {key}, CAST(avg(CAST(v AS DECIMAL(20, 10))) AS DOUBLE) AS pol, count(*) AS hits FROM vals GROUP BY {key})
SELECT d.{key},
       CASE WHEN {present('d.text')} THEN coalesce(a.pol, 0.0) END AS polarity,
       CASE WHEN {present('d.text')} THEN CAST(coalesce(a.hits, 0) AS INTEGER) END AS n_hits
FROM docs d LEFT JOIN agg a USING ({key})"""


def valence_sql(source: str, key: str, text: str) -> str:
    punct = PUNCT_CLASS
    return f"""
WITH docs AS (SELECT {key}, {text} AS text FROM ({source})),
pieces AS (SELECT {key}, unnest(p) AS piece, generate_subscripts(p, 1) AS i
           FROM (SELECT {key}, regexp_extract_all(text, '[^{WS}]+') AS p FROM docs WHERE {present('text')})),
toks AS (SELECT pc.{key}, pc.i,
                CASE WHEN v.word IS NOT NULL THEN pc.piece
                     ELSE regexp_replace(pc.piece, '^{punct}+|{punct}+$', '', 'g') END AS tok
         FROM pieces pc LEFT JOIN valence_lexicon v ON v.word = {lower_full('pc.piece')}),
look AS (SELECT t.{key}, t.i, t.tok, {lower_full('t.tok')} AS lw, coalesce(v.valence, 0.0) AS val, m.boost, m.is_negator,
                regexp_matches(t.tok, '[\\p{{Lu}}\\p{{Lt}}]') AND NOT regexp_matches(t.tok, '\\p{{Ll}}') AS caps
         FROM toks t LEFT JOIN valence_lexicon v ON v.word = {lower_full('t.tok')}
         LEFT JOIN modifier_words m ON m.word = {lower_full('t.tok')}
         WHERE t.tok <> ''),
win AS (SELECT *,
          coalesce(lag(boost, 1) OVER w, 0.0) AS b1, coalesce(lag(boost, 2) OVER w, 0.0) AS b2,
          coalesce(lag(boost, 3) OVER w, 0.0) AS b3,
          CAST(coalesce(lag(is_negator, 1) OVER w, false) AS INTEGER)
            + CAST(coalesce(lag(is_negator, 2) OVER w, false) AS INTEGER)
            + CAST(coalesce(lag(is_negator, 3) OVER w, false) AS INTEGER) AS negs,
          sum(CAST(caps AS INTEGER)) OVER d AS n_caps, count(*) OVER d AS n_tok,
          min(CASE WHEN lw = 'but' THEN i END) OVER d AS but_i
        FROM look WINDOW w AS (PARTITION BY {key} ORDER BY i), d AS (PARTITION BY {key})),
contrib AS (
  SELECT {key}, CASE WHEN val <> 0 THEN
      (val + CASE WHEN caps AND n_caps > 0 AND n_caps < n_tok THEN sign(val) * 0.733 ELSE 0.0 END
           + sign(val) * (b1 * 1.0 + b2 * 0.95 + b3 * 0.9))
      * pow(-0.74, negs)
      * CASE WHEN but_i IS NULL THEN 1.0 WHEN i < but_i THEN 0.5 WHEN i > but_i THEN 1.5 ELSE 1.0 END
    ELSE 0.0 END AS c
  FROM win),
sums AS (SELECT {key}, sum(c) AS s FROM contrib GROUP BY {key}),
scored AS (
  SELECT d.{key}, d.text, coalesce(s.s, 0.0) AS s,
         least(length(d.text) - length(replace(d.text, '!', '')), 4) * 0.292
         + CASE WHEN length(d.text) - length(replace(d.text, '?', '')) > 3 THEN 0.96
                WHEN length(d.text) - length(replace(d.text, '?', '')) > 1
                THEN (length(d.text) - length(replace(d.text, '?', ''))) * 0.18 ELSE 0.0 END AS amp
  FROM docs d LEFT JOIN sums s USING ({key})),
boosted AS (SELECT {key}, text, CASE WHEN s > 0 THEN s + amp WHEN s < 0 THEN s - amp ELSE s END AS s FROM scored)
SELECT {key}, CASE WHEN {present('text')} THEN round(s / sqrt(s * s + 15), 4) END AS compound FROM boosted"""


def polarity_label_sql(score: str, long: bool = False) -> str:
    suffix = " Sentiment" if long else ""
    return (f"CASE WHEN {score} IS NULL OR isnan({score}) THEN NULL WHEN {score} > 0 THEN 'Positive{suffix}' "
            f"WHEN {score} < 0 THEN 'Negative{suffix}' ELSE 'Neutral{suffix}' END")


def valence_label_sql(compound: str) -> str:
    return (f"CASE WHEN {compound} IS NULL OR isnan({compound}) THEN NULL WHEN {compound} >= 0.05 THEN 'Positive Emotion' "
            f"WHEN {compound} <= -0.05 THEN 'Negative Emotion' ELSE 'Neutral Emotion' END")


DISTINCT_POSTS = "SELECT DISTINCT post_id, text FROM sentiment_posts"


# News ------------------------------------------------------------------------

WORD_BOUNDARY = r"[^\p{L}\p{N}_]"
FUSED = (("can", "not"), ("gim", "me"), ("gon", "na"), ("got", "ta"), ("lem", "me"), ("wan", "na"))
QUOTES = "«»“”‘’„"


def split_fused(expr: str) -> str:
    """Whole-word cannot, gimme, gonna, gotta, lemme, wanna split in two (two passes cover adjacent words)."""
    out = expr
    for _ in range(2):
        for a, b in FUSED:
            pattern = f"(?i)(^|{WORD_BOUNDARY})({a})({b})($|{WORD_BOUNDARY})"
            out = f"regexp_replace({out}, '{pattern}', '\\1 \\2 \\3 \\4', 'g')"
    return out


def strip_punct(expr: str) -> str:
    return f"regexp_replace({expr}, '{PUNCT_CLASS}', '', 'g')"


def profile_tokens(stripped: str) -> str:
    return f"regexp_extract_all({split_fused(stripped)}, '[{QUOTES}]|[^{WS}{QUOTES}]+')"


def profile_counts(text: str) -> str:
    """word_count, sentence_count, token_count of a headline column (null when missing)."""
    s = strip_punct(text)
    return f"""
CASE WHEN {present(text)} THEN CAST(len({profile_tokens(s)}) AS INTEGER) END AS word_count,
CASE WHEN {present(text)} THEN CASE WHEN regexp_full_match({s}, '[{WS}]*') THEN 0 ELSE 1 END END AS sentence_count,
CASE WHEN {present(text)} THEN CAST(len({profile_tokens(lower_full(s))}) AS INTEGER) END AS token_count"""


# A single text key for news item versions, so the per-document SQL can take one key column.
NEWS_DOC_KEY = "CAST(article_id AS VARCHAR) || '@' || CAST(epoch_us(ingested_at) AS VARCHAR)"

DISTINCT_NEWS = f"SELECT DISTINCT {NEWS_DOC_KEY} AS doc_key, article_id, ingested_at, headline FROM news_articles"


def grams(source: str, key: str, text: str) -> str:
    """(key, gram): character 1-3-grams of the padded lower-cased words of the first 10,000 characters."""
    words = f"regexp_extract_all({lower_full(f'substr({text}, 1, 10000)')}, '[\\p{{L}}\\p{{M}}]+')"
    padded = "(' ' || w || ' ')"
    return f"""
SELECT {key}, unnest(list_concat(
    list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)),
    list_transform(range(1, length(w) + 2), lambda i: substr({padded}, i, 2)),
    list_transform(range(1, length(w) + 1), lambda i: substr({padded}, i, 3)))) AS gram
FROM (SELECT {key}, unnest({words}) AS w FROM ({source}))"""


def language_profiles(training_filter: str = "TRUE") -> str:
    """(lang, gram, n, log_prob, unseen) fitted on news rows with a headline and a declared language."""
    training = (f"SELECT lower(trim(feed_lang)) AS lang, headline FROM news_articles "
                f"WHERE {present('headline')} AND feed_lang IS NOT NULL AND ({training_filter})")
    return f"""
WITH counts AS (SELECT lang, gram, count(*) AS n FROM ({grams(training, 'lang', 'headline')}) GROUP BY ALL),
totals AS (SELECT lang, sum(n) AS t FROM counts GROUP BY lang),
distinct_grams AS (SELECT count(DISTINCT gram) AS g FROM counts)
SELECT c.lang, c.gram, c.n, ln((c.n + 0.5) / (t.t + 0.5 * d.g)) AS log_prob, ln(0.5 / (t.t + 0.5 * d.g)) AS unseen
FROM counts c JOIN totals t USING (lang), distinct_grams d"""


def detected_languages(docs: str, key: str, text: str, training_filter: str = "TRUE") -> str:
    """(key, detected_language) for every row of ``docs``; 'unknown' when missing or no gram is known."""
    profile = language_profiles(training_filter)
    return f"""
WITH profile AS ({profile}),
langs AS (SELECT DISTINCT lang, unseen FROM profile),
doc_grams AS (SELECT {key}, gram FROM ({grams(f"SELECT * FROM ({docs}) WHERE {present(text)}", key, text)})
              WHERE gram IN (SELECT gram FROM profile)),
scores AS (
  SELECT g.{key}, l.lang, sum(coalesce(p.log_prob, l.unseen)) AS score
  FROM doc_grams g CROSS JOIN langs l LEFT JOIN profile p ON p.lang = l.lang AND p.gram = g.gram
  GROUP BY ALL),
best AS (SELECT {key}, first(lang ORDER BY score DESC, lang) AS lang FROM scores GROUP BY {key})
SELECT d.{key}, coalesce(b.lang, 'unknown') AS detected_language
FROM (SELECT DISTINCT {key} FROM ({docs})) d LEFT JOIN best b USING ({key})"""


NEWS_PROFILED = f"""
WITH rows AS (SELECT {NEWS_DOC_KEY} AS doc_key, * FROM news_articles),
detected AS ({detected_languages(DISTINCT_NEWS, 'doc_key', 'headline')})
SELECT r.article_id, r.headline, r.short_description, r.category, r.authors, r.keywords, r.link, r.feed_lang,
       r.published_at, r.ingested_at, d.detected_language, {profile_counts('r.headline')}
FROM rows r JOIN detected d USING (doc_key)"""

OPENING_MARKS = "\"''“‘«„‹(\\[{"
CLOSING_MARKS = "\"''”’»›)\\]}"


def sentences(docs: str, key: str, text: str) -> str:
    closers = f"[{CLOSING_MARKS}]"
    openers = f"[{OPENING_MARKS}]"
    return f"""
WITH pieces AS (SELECT {key}, unnest(p) AS piece, generate_subscripts(p, 1) AS i
                FROM (SELECT {key}, regexp_extract_all({text}, '[^{WS}]+') AS p FROM ({docs}) WHERE {present(text)})),
flagged AS (
  SELECT {key}, i, piece, regexp_extract(piece, '([.?!]+){closers}*$', 1) AS run,
         regexp_replace({lower_full(f"regexp_replace(regexp_extract(piece, '^(.*?[.?!]+){closers}*$', 1), '^{openers}+', '')")},
                        '\\.$', '') AS core
  FROM pieces),
marked AS (
  SELECT {key}, i, piece,
         CAST(length(run) > 0 AND NOT (run = '.' AND (core IN (SELECT lower(abbreviation) FROM abbreviations)
                                                      OR regexp_full_match(core, '\\p{{L}}'))) AS INTEGER) AS boundary
  FROM flagged),
numbered AS (
  SELECT {key}, i, piece, coalesce(sum(boundary) OVER (PARTITION BY {key} ORDER BY i
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos
  FROM marked)
SELECT {key}, CAST(pos AS INTEGER) AS pos, string_agg(piece, ' ' ORDER BY i) AS sentence FROM numbered GROUP BY ALL"""
