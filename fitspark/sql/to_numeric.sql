SELECT row_num, (CASE WHEN regexp_full_match(trim(distance_qty), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(distance_qty) AS DOUBLE) END) AS distance_qty, (CASE WHEN regexp_full_match(trim(duration), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(duration) AS DOUBLE) END) AS duration FROM sheet_rows
