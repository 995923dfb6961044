SELECT id, model_id, accuracy, loss, val_loss, cities_count, data_points_count, created_at
FROM model_runs ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 1
