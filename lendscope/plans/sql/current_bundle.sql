-- The id of the bundle that was trained last.
SELECT bundle_id FROM model_bundles ORDER BY trained_at DESC, bundle_id DESC LIMIT 1
