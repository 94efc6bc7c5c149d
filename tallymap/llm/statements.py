"""Independent DuckDB SQL reference implementations that the tests use to verify some of the corpus jobs."""

WITHOUT_REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest(list_transform(range(1, len(words) - 33), lambda i: array_to_string(words[i:i + 34], ' '))) AS phrase
    FROM texts
), covered AS (
    SELECT doc_id, unnest(range(start, start + 35)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

# The perplexity job's output columns that do not depend on sampling.
UNIGRAM_BASE_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Prefix trie nodes for ``conversations`` and the ids in ``conv_ids``. Turn numbers must be unique per conversation.
PREFIX_TRIE_NODES = r"""
WITH spoken AS (
    SELECT conv_id, list([coalesce(role, ''), coalesce(text, '')] ORDER BY turn NULLS FIRST) AS turns
    FROM conversations GROUP BY conv_id
), paths AS (
    SELECT conv_id, depth, depth = len(turns) AS is_end,
           min(conv_id) OVER (PARTITION BY turns[:depth]) AS owner,
           count(*) OVER (PARTITION BY turns[:depth]) AS n_convs,
           CASE WHEN depth > 0 THEN len(regexp_extract_all(turns[depth][2], '[^\x20\x09-\x0D]+')) ELSE 0 END AS n_words
    FROM (SELECT conv_id, coalesce(turns, []) AS turns, unnest(range(coalesce(len(turns), 0) + 1)) AS depth
          FROM conv_ids LEFT JOIN spoken USING (conv_id))
), nodes AS (
    SELECT own.conv_id, own.depth, above.owner AS parent_conv_id, own.n_convs, own.n_words
    FROM paths own LEFT JOIN paths above ON above.conv_id = own.conv_id AND above.depth = own.depth - 1
    WHERE own.conv_id = own.owner
), counted AS (
    SELECT *, (SELECT count(*) FROM nodes child WHERE child.parent_conv_id = n.conv_id AND child.depth = n.depth + 1)
              AS n_children
    FROM nodes n
), subtrees AS (
    SELECT above.owner AS conv_id, above.depth, count(*) FILTER (n_children = 0) AS n_leaves,
           CAST(sum((below.n_convs - 1) * below.n_words) AS BIGINT) AS saved_tokens
    FROM counted below JOIN paths above ON above.conv_id = below.conv_id AND above.depth <= below.depth
    GROUP BY ALL
), endings AS (
    SELECT owner AS conv_id, depth, string_agg(CAST(paths.conv_id AS VARCHAR), ',' ORDER BY paths.conv_id) AS ids
    FROM paths WHERE is_end GROUP BY owner, depth
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
       sha256(coalesce(ids, '')) AS ends_sha256
FROM counted JOIN subtrees USING (conv_id, depth) LEFT JOIN endings USING (conv_id, depth)
"""
