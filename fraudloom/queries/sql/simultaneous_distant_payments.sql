-- uses: risk_scores
SELECT transaction_id, user_id, transaction_timestamp, amount, city, latitude, longitude, risk_score
FROM risk_scores AS own
WHERE EXISTS (
    FROM risk_scores AS other
    WHERE other.user_id = own.user_id AND other.transaction_timestamp = own.transaction_timestamp
      AND sin(radians(own.latitude)) * sin(radians(other.latitude))
          + cos(radians(own.latitude)) * cos(radians(other.latitude)) * cos(radians(own.longitude - other.longitude))
          < cos(100 / 3959)
)
