with opening as (
    select id, null::timestamp as moment, false as deleted,
           upper(trim(country, ' ')) as place, upper(trim(state, ' ')) as area
    from shop_users
    qualify row_number() over (partition by id order by place nulls last, area nulls last) = 1
), later as (
    select id, updated_at, deleted, upper(trim(country, ' ')), upper(trim(state, ' '))
    from user_updates
    qualify row_number() over (partition by id, updated_at order by update_id desc) = 1
), changes as (
    from (from opening union all from later)
    where id is not null
    window history as (partition by id order by moment nulls first)
    qualify deleted or lag(deleted, 1, true) over history
         or place is distinct from lag(place) over history or area is distinct from lag(area) over history
)
select id as user_id,
       count(*) filter (not deleted) over history as version,
       place as country, area as state,
       moment as valid_from,
       lead(moment) over history as valid_to,
       valid_to is null as is_current
from changes
window history as (partition by id order by moment nulls first)
qualify not deleted
