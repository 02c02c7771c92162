SELECT * FROM $sort_bars WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-03-10'
