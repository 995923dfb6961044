SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position,
       id, model_id, accuracy, loss, val_loss, created_at FROM model_runs
