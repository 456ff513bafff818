SELECT * FROM ${silver_reviews} WHERE NOT isnan(review_score)
