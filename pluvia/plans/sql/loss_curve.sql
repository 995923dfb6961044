WITH r AS (SELECT id, training_history.epochs AS e, training_history.trainLoss AS t,
                  training_history.valLoss AS v FROM model_runs WHERE training_history IS NOT NULL),
p AS (SELECT id, e, t, v, unnest(generate_series(1, greatest(coalesce(len(e), 0), coalesce(len(t), 0), coalesce(len(v), 0)))) AS k
      FROM r WHERE greatest(coalesce(len(e), 0), coalesce(len(t), 0), coalesce(len(v), 0)) > 0)
SELECT id AS run_id, CAST(k AS INTEGER) AS position, e[k] AS epoch, t[k] AS train_loss, v[k] AS val_loss FROM p
