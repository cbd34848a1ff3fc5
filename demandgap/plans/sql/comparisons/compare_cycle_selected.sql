, latest AS (
  SELECT upload_id, dimension, chosen FROM filter_choices
  QUALIFY row_number() OVER (PARTITION BY upload_id, dimension ORDER BY chosen_at DESC, choice_id DESC) = 1
),
choices AS (SELECT * FROM latest WHERE chosen IS NOT NULL)
