-- uses: event_panes
SELECT result.* FROM event_panes WHERE n = final_count
