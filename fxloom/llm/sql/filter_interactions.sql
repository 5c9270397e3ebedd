-- What each of five text filters removes in every order, simulated document by document.
with texts as (
    select doc_id, coalesce(source, '') as part, coalesce(text, '') as text,
        list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') as words
    from documents
), marks as (
    select doc_id, max(quality = 1) as good, max(toxic = 1) as toxic from labels group by doc_id
), failures as (
    select part, coalesce(good, false) as good, coalesce(toxic, false) as toxic,
        [len(words) < 200,
         100 * len(list_distinct(words)) < 50 * len(words),
         100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
         regexp_matches(text, '[#$%&*|]'),
         coalesce(doc_id > min(doc_id) over (partition by text), min(doc_id) over (partition by text) is not null)] as failed
    from texts left join marks using (doc_id)
), kinds as (
    select part, failed, count(*) as n, count(*) filter (good) as good, count(*) filter (toxic) as toxic from failures group by all
), letters as (
    select unnest(['A', 'B', 'C', 'D', 'E']) as f
), orders as (
    select a.f || b.f || c.f || d.f || e.f as filter_order
    from letters a
    join letters b on b.f <> a.f
    join letters c on c.f not in (a.f, b.f)
    join letters d on d.f not in (a.f, b.f, c.f)
    join letters e on e.f not in (a.f, b.f, c.f, d.f)
), walks as (
    -- The first step of the order whose filter fails the document, or 6.
    select *, list_min([case when failed[i] then instr(filter_order, substr('ABCDE', i, 1)) else 6 end for i in [1, 2, 3, 4, 5]]) as gone_at
    from kinds cross join orders
), steps as (
    select part, filter_order, step::int as step, substr(filter_order, step, 1) as f,
        sum(n) filter (gone_at > step) as kept,
        sum(n) filter (gone_at = step) as removed,
        sum(n) filter (gone_at < step and failed[instr('ABCDE', substr(filter_order, step, 1))]) as redundant,
        sum(n) filter (failed[instr('ABCDE', substr(filter_order, step, 1))] and len(list_filter(failed, lambda x: x)) = 1) as unique_fails,
        sum(good) filter (gone_at = step) as good_lost,
        sum(toxic) filter (gone_at = step) as toxic_lost
    from walks cross join range(1, 6) as s(step) group by all
)
select part, filter_order, step, coalesce(kept, 0)::bigint as kept, coalesce(removed, 0)::bigint as removed,
    coalesce(redundant, 0)::bigint as redundant, coalesce(unique_fails, 0)::bigint as unique_fails,
    coalesce(good_lost, 0)::bigint as good_lost, coalesce(toxic_lost, 0)::bigint as toxic_lost,
    coalesce(sum(removed) over (partition by part, f), 0)::bigint as shapley
from steps
