half_years (window_start, window_end) AS (
    VALUES (DATE '2023-01-01', DATE '2023-06-30'), (DATE '2023-07-01', DATE '2023-12-31'),
           (DATE '2024-01-01', DATE '2024-06-30'), (DATE '2024-07-01', DATE '2024-12-31'),
           (DATE '2025-01-01', DATE '2025-06-30'), (DATE '2025-07-01', DATE '9999-12-31')
)
