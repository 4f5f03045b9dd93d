-- A lossless CSV round trip returns the stored rows unchanged.
SELECT * FROM catalog_snapshot
