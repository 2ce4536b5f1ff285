select zip_code, count(*) as point_count, median(lat) as lat, median(lng) as lng
from (
    select distinct
        repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix as zip_code,
        geolocation_lat as lat,
        geolocation_lng as lng
    from raw_geolocation
)
where zip_code is not null and lat between -90 and 90 and lng between -180 and 180
group by zip_code
