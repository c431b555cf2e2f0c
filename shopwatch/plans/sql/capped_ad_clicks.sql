SELECT arrival_no, user_id, ad_id, province, city, ts
FROM clicks
WHERE click_no <= 100
