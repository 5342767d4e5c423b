"""DuckDB SQL reference implementations of two queries, used to verify results in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWER = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = rf"""
with recursive
worded as (select doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') as words from documents),
placed as (select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place from worded),
shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word) over text, lead(word, 2) over text) as shingle
    from placed
    window text as (partition by doc_id order by place)
    qualify place <= greatest(n - 2, 1)
),
sizes as (select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as n
    from shingles a join shingles b using (shingle) group by all
),
links as (
    select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reached(doc_id, lower_id) as (
    select doc_id, doc_id from documents
    union
    select other, lower_id from reached join links on one = doc_id where lower_id < other
)
select doc_id, n_shingles, min(lower_id) as component_id, min(lower_id) = doc_id as kept
from reached join sizes using (doc_id)
group by doc_id, n_shingles
"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
with
items as (select item_id, {_PLAIN_WORDS} as words, least(len(words), 13) as length from benchmark),
windows as (
    select item_id, length, unnest([words[i : i + length - 1] for i in range(1, len(words) - length + 2)]) as run
    from items where length > 0
),
worded as (select doc_id, {_PLAIN_WORDS} as words, len(words) as n_words from documents),
runs as (
    select doc_id, unnest(range(1, n_words - length + 2)) as start,
        unnest([words[i : i + length - 1] for i in range(1, n_words - length + 2)]) as run
    from worded, (select distinct length from windows)
),
hits as (select doc_id, item_id, unnest(range(start, start + length)) as place from runs join windows using (run))
select doc_id, n_words, count(distinct place) as n_hit, count(distinct item_id) as n_items,
    sha256(coalesce(string_agg(distinct item_id::varchar, ',' order by item_id::varchar), '')) as items_sha256,
    n_hit > 0 and 20 * n_hit >= n_words as contaminated
from worded left join hits using (doc_id)
group by doc_id, n_words
"""
