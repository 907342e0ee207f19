-- uses: backfill_window_stats
SELECT * FROM backfill_window_stats
