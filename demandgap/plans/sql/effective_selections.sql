-- The latest saved choice of each upload and dimension.
SELECT upload_id, dimension, chosen, choice_id FROM filter_choices
QUALIFY row_number() OVER (PARTITION BY upload_id, dimension ORDER BY chosen_at DESC, choice_id DESC) = 1
