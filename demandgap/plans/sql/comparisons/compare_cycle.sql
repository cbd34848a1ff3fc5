, choices AS (SELECT upload_id, dimension, chosen FROM filter_choices WHERE false)
