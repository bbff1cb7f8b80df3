-- DuckDB counts edits in bytes, so each pair of names is first respelled with one byte per character.
with named as (
    select distinct id, trim(postal_code, ' ') as code,
           string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') as letters
    from shop_users
    where trim(first_name, ' ') <> '' and trim(last_name, ' ') <> '' and trim(postal_code, ' ') <> ''
), pairs as (
    select a.id as user_id_a, b.id as user_id_b, a.letters as one, b.letters as other,
           list_sort(list_distinct(a.letters || b.letters)) as alphabet
    from named a join named b on a.code = b.code and a.id < b.id
    where abs(len(a.letters) - len(b.letters)) <= 2
)
select user_id_a, user_id_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) for letter in one], ''),
           array_to_string([chr(list_position(alphabet, letter)) for letter in other], '')
       )) as distance
from pairs
group by user_id_a, user_id_b
having distance <= 2
