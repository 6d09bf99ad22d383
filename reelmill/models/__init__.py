"""Models trained on the cleaned tables: film scores, ratings, revenues and recommendations."""
