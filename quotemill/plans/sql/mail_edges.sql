WITH entries AS (
    SELECT message_id, subject, sender,
           unnest(list_concat(to_list, cc_list, resent_to, resent_cc)) AS recipient
    FROM desk_mail
), edges AS (
    SELECT *, [trim(if(contains(e, '<') AND contains(split_part(e, '<', -1), '>'),
                       split_part(split_part(e, '<', -1), '>', 1), e), ' ')
               FOR e IN [sender, recipient]] AS ends
    FROM entries
)
SELECT message_id, ends[1] AS src, ends[2] AS dst, subject FROM edges WHERE src <> '' AND dst <> ''
