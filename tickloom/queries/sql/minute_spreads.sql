-- uses: closing_quotes
SELECT * EXCLUDE (bid_qty, ask_qty) FROM closing_quotes
