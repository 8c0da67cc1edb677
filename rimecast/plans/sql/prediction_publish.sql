WITH calls AS (
    SELECT site_id, target_date, 1 AS message_id, 'input_boolean' AS domain,
        if(prediction = 1, 'turn_on', 'turn_off') AS service, entity_id, NULL::DOUBLE AS confidence_percent
    FROM daily_prediction_run JOIN sensors USING (site_id)
    WHERE sensor = 'prediction'
    UNION ALL
    SELECT site_id, target_date, 2, 'input_number', 'set_value', entity_id, round_even(confidence * 100, 2)
    FROM daily_prediction_run JOIN sensors USING (site_id)
    WHERE sensor = 'prediction_prob' AND confidence IS NOT NULL
)
SELECT *, replace(
    json_object(
        'id', message_id, 'type', 'call_service', 'domain', domain, 'service', service,
        'target', {'entity_id': entity_id}, 'service_data', {'value': confidence_percent}
    ),
    ',"service_data":{"value":null}', ''
) AS message
FROM calls
