SELECT DISTINCT site_id, true AS is_header, 'claim_id,denial_day,denial_type,total_charge,reason' AS csv_record
FROM denials
UNION ALL
SELECT site_id, false, array_to_string([
    CASE WHEN regexp_matches(cell, '[",\r\n]') THEN '"' || replace(cell, '"', '""') || '"' ELSE coalesce(cell, '') END
    FOR cell IN [claim_id::VARCHAR, strftime(denial_day, '%m/%d/%Y'), denial_type, total_charge::VARCHAR, reason]], ',')
FROM denials
